-- Every arrival with every later departure of its tail from that airport, on that flight date or the next.
SELECT inbound.flight_id AS inbound_flight_id, outbound.flight_id AS outbound_flight_id,
       inbound.tail_number, inbound.airline_code, inbound.destination_airport AS airport_code,
       inbound.flight_date + to_minutes(inbound.arrival_time // 100 * 60 + inbound.arrival_time % 100) AS arrival_ts,
       outbound.flight_date + to_minutes(outbound.departure_time // 100 * 60 + outbound.departure_time % 100)
           AS departure_ts,
       inbound.bk_flight_dated AS bk_inbound, outbound.bk_flight_dated AS bk_outbound,
       inbound.cancelled OR outbound.cancelled AS any_cancelled
FROM dated_legs inbound
JOIN dated_legs outbound
  ON outbound.tail_number = inbound.tail_number AND outbound.origin_airport = inbound.destination_airport
WHERE inbound.arrival_time IS NOT NULL AND outbound.departure_time IS NOT NULL
  AND (outbound.flight_date = inbound.flight_date + 1
       OR outbound.flight_date = inbound.flight_date AND outbound.departure_time > inbound.arrival_time)
