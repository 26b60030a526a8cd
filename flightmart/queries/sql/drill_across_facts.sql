WITH flight AS (
    SELECT airline_key, tail_number, count(*) AS fact_legs, sum(estimated_loss_usd)::DECIMAL(20, 2) AS loss_usd
    FROM flight_fact JOIN aircraft_versions USING (aircraft_key) GROUP BY ALL
), daily AS (
    SELECT airline_key, coalesce(tail_number, 'UNKNOWN') AS tail_number,
           sum(daily_flight_count)::BIGINT AS snapshot_legs, sum(tech_incident_count)::BIGINT AS incidents
    FROM daily_fact LEFT JOIN aircraft_versions USING (aircraft_key) GROUP BY ALL
), ground AS (
    SELECT airline_key, coalesce(tail_number, 'UNKNOWN') AS tail_number,
           count(*) AS turnarounds, sum(variance_mins)::BIGINT AS variance_mins
    FROM turnaround_fact LEFT JOIN aircraft_versions USING (aircraft_key) GROUP BY ALL
)
SELECT * FROM flight FULL JOIN daily USING (airline_key, tail_number) FULL JOIN ground USING (airline_key, tail_number)
