SELECT owner_code, month_number, count(*) AS snapshot_rows, sum(daily_flight_count)::BIGINT AS legs,
       sum(daily_air_time)::BIGINT AS air_time_mins, sum(daily_delay_mins_total)::BIGINT AS delay_mins,
       sum(tech_incident_count)::BIGINT AS incidents,
       (sum(cumulative_flight_hours) FILTER (is_last))::DECIMAL(20, 2) AS closing_hours
FROM (
    SELECT fact.*, coalesce(iata_code, 'UN') AS owner_code, date_key // 100 % 100 AS month_number,
           date_key = max(date_key) OVER (PARTITION BY owner_code, month_number, tail_number) AS is_last
    FROM daily_fact fact
    LEFT JOIN airlines ON airline_id = airline_key
    LEFT JOIN aircraft_versions USING (aircraft_key)
)
GROUP BY 1, 2
