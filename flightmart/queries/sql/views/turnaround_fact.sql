SELECT inbound_flight_id, outbound_flight_id,
       strftime(arrival_ts, '%Y%m%d')::INT AS arrival_date_key,
       strftime(departure_ts, '%Y%m%d')::INT AS departure_date_key,
       strftime(arrival_ts, '%H%M')::SMALLINT AS arrival_time_key,
       strftime(departure_ts, '%H%M')::SMALLINT AS departure_time_key,
       coalesce(port.airport_id, -1) AS airport_key,
       coalesce(plane.aircraft_key, -1) AS aircraft_key,
       coalesce(carrier.airline_id, -1) AS airline_key,
       bk_inbound, bk_outbound, arrival_ts, departure_ts,
       45 AS planned_mins, ground_mins::INT AS actual_mins, (ground_mins - 45)::INT AS variance_mins,
       ground_mins > 75 AS is_bottleneck
FROM turnarounds turn
LEFT JOIN airports port ON port.iata_code = turn.airport_code
LEFT JOIN airlines carrier ON carrier.iata_code = turn.airline_code
LEFT JOIN (
    SELECT tail_number, max(aircraft_key) AS aircraft_key FROM aircraft_versions WHERE is_active GROUP BY 1
) plane ON plane.tail_number = turn.tail_number
