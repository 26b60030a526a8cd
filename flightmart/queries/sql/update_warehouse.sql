-- Two full loads against the refreshed dimensions, the second of the standing rows:
-- airports := SELECT * FROM airports WHERE iata_code <> 'UNK'
-- airlines := SELECT * FROM airlines WHERE iata_code <> 'UN'
-- aircraft_versions := SELECT * FROM refreshed_versions
-- first_rows := SELECT * FROM fact_rows
-- first_run := SELECT 1 AS run_no, count(*) AS rows_read, max(updated_date) AS newest FROM flights
-- flights := SELECT * FROM standing_flights
WITH runs AS (
    FROM first_run UNION ALL SELECT 2, (SELECT count(*) FROM flight_updates), max(updated_date) FROM flights
), changes AS (
    SELECT 1 AS run_no, table_name, NULL AS earlier, content AS later, minutes FROM first_rows
    UNION ALL
    SELECT 2, table_name, earlier.content, later.content, later.minutes
    FROM first_rows earlier FULL JOIN fact_rows later USING (table_name, key)
)
SELECT run_no, table_name, count(later) AS row_count, coalesce(sum(minutes), 0)::BIGINT AS total_minutes, rows_read,
       count(later) FILTER (earlier IS NULL) AS rows_inserted, count(*) FILTER (earlier <> later) AS rows_updated,
       count(earlier) FILTER (later IS NULL) AS rows_deleted, coalesce(newest, TIMESTAMP '1900-01-01') AS mark_after
FROM (FROM runs, (VALUES ('fact_flight'), ('fact_aircraft_daily'), ('fact_turnaround')) facts (table_name))
LEFT JOIN changes USING (run_no, table_name)
GROUP BY run_no, table_name, rows_read, newest
