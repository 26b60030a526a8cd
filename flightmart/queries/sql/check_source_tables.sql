WITH rules AS (
    SELECT table_name, rule, unnest(column_names) AS column_name
    FROM (VALUES
        ('flights', 'unique', ['flight_id']),
        ('flights', 'not_null', ['flight_id', 'flight_year', 'flight_month', 'flight_day', 'day_of_week',
                                 'airline_code', 'flight_number', 'origin_airport', 'destination_airport',
                                 'diverted', 'cancelled', 'created_date', 'updated_date']),
        ('airports', 'unique', ['airport_id', 'iata_code']),
        ('airports', 'not_null', ['airport_id', 'iata_code', 'airport_name', 'city', 'state', 'country',
                                  'created_date', 'updated_date']),
        ('airlines', 'unique', ['airline_id', 'iata_code']),
        ('airlines', 'not_null', ['airline_id', 'iata_code', 'airline_name', 'created_date', 'updated_date']),
        ('aircraft', 'unique', ['aircraft_id', 'tail_number']),
        ('aircraft', 'not_null', ['aircraft_id', 'tail_number', 'created_date', 'updated_date'])
    ) declared (table_name, rule, column_names)
), counts AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (
        SELECT 'flights' AS table_name, COLUMNS(*)::VARCHAR FROM flights
        UNION ALL BY NAME SELECT 'airports' AS table_name, COLUMNS(*)::VARCHAR FROM airports
        UNION ALL BY NAME SELECT 'airlines' AS table_name, COLUMNS(*)::VARCHAR FROM airlines
        UNION ALL BY NAME SELECT 'aircraft' AS table_name, COLUMNS(*)::VARCHAR FROM aircraft
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
)
SELECT table_name, rule, column_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
       coalesce(sum(n) FILTER (if(rule = 'unique', value IS NOT NULL AND n > 1, value IS NULL)), 0)::BIGINT
           AS violating_rows,
       count(value) FILTER (rule = 'unique' AND n > 1) AS repeated_values, violating_rows = 0 AS passed
FROM rules LEFT JOIN counts USING (table_name, column_name)
GROUP BY 1, 2, 3
