WITH rules (table_name, rule, column_name) AS (
    VALUES ('aircraft_staging', 'not_null', 'tail_number'), ('aircraft_staging', 'not_null', 'manufacturer'),
           ('aircraft_staging', 'not_null', 'model_name'), ('aircraft_staging', 'not_null', 'engine_type'),
           ('aircraft_staging', 'unique', 'stage_id'), ('aircraft_staging', 'unique', 'tail_number'),
           ('flight_updates', 'unique', 'flight_id')
), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT unnest(['stage_id', 'tail_number', 'manufacturer', 'model_name', 'engine_type']) AS column_name,
               unnest([stage_id::VARCHAR, tail_number, manufacturer, model_name, engine_type]) AS value
        FROM aircraft_staging
        UNION ALL SELECT 'flight_id', flight_id::VARCHAR FROM flight_updates
    )
    GROUP BY ALL
)
SELECT table_name, rule, column_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       coalesce(sum(n) FILTER (if(rule = 'unique', value IS NOT NULL AND n > 1, value IS NULL)), 0)::BIGINT
           AS violating_rows,
       count(value) FILTER (rule = 'unique' AND n > 1) AS repeated_values, violating_rows = 0 AS passed
FROM rules LEFT JOIN counts USING (column_name)
GROUP BY 1, 2, 3
