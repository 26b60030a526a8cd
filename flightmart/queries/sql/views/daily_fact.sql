SELECT leg.aircraft_key, date_key, coalesce(carrier.airline_id, -1) AS airline_key,
       count(*)::INT AS daily_flight_count,
       sum(coalesce(air_time, 0))::INT AS daily_air_time,
       sum(coalesce(airline_delay, 0))::INT AS daily_delay_mins_total,
       count(*) FILTER (airline_delay > 0)::INT AS tech_incident_count,
       if(leg.aircraft_key = -1, 0, max(running_air_time) / 60)::DECIMAL(10, 2) AS cumulative_flight_hours
FROM snapshot_legs leg
LEFT JOIN aircraft_versions plane ON plane.aircraft_key = leg.aircraft_key
LEFT JOIN airlines carrier ON carrier.iata_code = plane.airline_owner
GROUP BY 1, 2, 3
