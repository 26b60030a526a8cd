WITH days AS (
    SELECT DISTINCT tail_number, flight_date, (sum(coalesce(air_time, 0)) OVER so_far)::BIGINT AS air_time_mins,
           count(*) OVER so_far AS legs, count(*) FILTER (airline_delay > 0) OVER so_far AS incidents
    FROM calendar_legs WHERE tail_number IS NOT NULL
    WINDOW so_far AS (PARTITION BY tail_number ORDER BY flight_date)
)
SELECT tail_number, milestone::INT AS milestone_hours, flight_date AS reached_on, air_time_mins, legs, incidents
FROM (SELECT *, unnest(generate_series(100, air_time_mins // 60, 100)) AS milestone FROM days)
QUALIFY row_number() OVER (PARTITION BY tail_number, milestone ORDER BY flight_date) = 1
