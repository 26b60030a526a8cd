SELECT inbound_flight_id, outbound_flight_id, tail_number, airport_code, arrival_ts, departure_ts,
       (ground_mins - 45)::INT AS variance_mins, ground_mins > 75 AS is_bottleneck
FROM turnarounds
