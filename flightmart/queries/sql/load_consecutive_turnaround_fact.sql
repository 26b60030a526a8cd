SELECT inbound_flight_id, outbound_flight_id,
       strftime(arrival_ts, '%Y%m%d')::INT AS arrival_date_key,
       strftime(departure_ts, '%Y%m%d')::INT AS departure_date_key,
       strftime(arrival_ts, '%H%M')::SMALLINT AS arrival_time_key,
       strftime(departure_ts, '%H%M')::SMALLINT AS departure_time_key,
       coalesce((SELECT airport_id FROM airports WHERE iata_code = airport_code), -1) AS airport_key,
       coalesce((SELECT max(aircraft_key) FROM aircraft_versions
                 WHERE tail_number = turn.tail_number AND arrival_ts::DATE BETWEEN valid_from AND valid_to), -1)
           AS aircraft_key,
       coalesce((SELECT airline_id FROM airlines WHERE iata_code = inbound.airline_code), -1) AS airline_key,
       inbound.bk_flight_dated AS bk_inbound, outbound.bk_flight_dated AS bk_outbound, arrival_ts, departure_ts,
       45 AS planned_mins, actual_mins::INT AS actual_mins, variance_mins::INT AS variance_mins, is_bottleneck
FROM ground_stops turn
JOIN dated_legs inbound ON inbound.flight_id = inbound_flight_id
JOIN dated_legs outbound ON outbound.flight_id = outbound_flight_id
WHERE year(arrival_ts) = 2015 AND year(departure_ts) = 2015
