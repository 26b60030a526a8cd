SELECT measure_group, (date_key // 100 % 100 + 2) // 3 AS quarter, airline_key, measure,
       coalesce(sum(value), 0)::DECIMAL(20, 2) AS total
FROM (
    SELECT 'flight' AS measure_group, date_key, airline_key, measure, value
    FROM (SELECT *, 1 AS row_count FROM flight_fact) UNPIVOT INCLUDE NULLS (value FOR measure IN (
        row_count, distance, air_time_mins, dep_delay_mins, arr_delay_mins, weather_delay_mins, carrier_delay_mins,
        nas_delay_mins, security_delay_mins, late_aircraft_delay_mins, estimated_loss_usd))
    UNION ALL
    SELECT 'daily', date_key, airline_key, measure, value
    FROM (SELECT *, 1 AS row_count FROM daily_fact) UNPIVOT (value FOR measure IN (
        row_count, daily_flight_count, daily_air_time, daily_delay_mins_total, tech_incident_count,
        cumulative_flight_hours))
    UNION ALL
    SELECT 'turnaround', arrival_date_key, airline_key, measure, value
    FROM (SELECT *, 1 AS row_count FROM turnaround_fact) UNPIVOT (value FOR measure IN (
        row_count, planned_mins, actual_mins, variance_mins))
)
GROUP BY ALL
