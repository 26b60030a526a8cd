SELECT *, delay_mins / nullif(sum(delay_mins) OVER (PARTITION BY airline_code), 0) AS share
FROM (
    SELECT airline_code, cause, airline_name, coalesce(sum(minutes), 0)::BIGINT AS delay_mins
    FROM (
        SELECT airline_code, airline_name, unnest(['weather', 'carrier', 'nas', 'late_aircraft']) AS cause,
               unnest([weather_delay, airline_delay, air_system_delay, late_aircraft_delay]) AS minutes
        FROM fact_legs
    )
    GROUP BY ALL
)
