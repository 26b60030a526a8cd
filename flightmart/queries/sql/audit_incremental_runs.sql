WITH taken AS (
    SELECT flight_id, updated_date,
           1 + (updated_date > TIMESTAMP '2015-07-01')::INT + (updated_date > TIMESTAMP '2016-01-01')::INT AS run_no,
           min(run_no) OVER (PARTITION BY flight_id) AS first_run
    FROM (SELECT * FROM flights UNION ALL SELECT * FROM flight_updates)
), runs AS (
    SELECT run_no, coalesce(max(max(updated_date)) OVER (ORDER BY run_no), TIMESTAMP '1900-01-01') AS mark_after,
           count(flight_id) AS rows_read,
           count(DISTINCT flight_id) FILTER (first_run = run_no) AS rows_inserted,
           count(DISTINCT flight_id) FILTER (first_run < run_no) AS rows_updated
    FROM (VALUES (1), (2), (3), (4)) numbers (run_no) LEFT JOIN taken USING (run_no)
    GROUP BY run_no
)
SELECT run_no, lag(mark_after, 1, TIMESTAMP '1900-01-01') OVER (ORDER BY run_no) AS mark_before, * EXCLUDE (run_no)
FROM runs
