-- One stop per flown leg, completed if the tail's next leg leaves that airport.
SELECT inbound.flight_id AS inbound_flight_id, inbound.tail_number, inbound.destination_airport AS airport_code,
       inbound.arrival AS arrival_ts, outbound.flight_id AS outbound_flight_id, outbound.departure AS departure_ts,
       date_diff('minute', inbound.arrival, outbound.departure) AS actual_mins,
       actual_mins - 45 AS variance_mins, coalesce(variance_mins > 30, false) AS is_bottleneck
FROM flown_legs inbound
LEFT JOIN flown_legs outbound
  ON outbound.tail_number = inbound.tail_number AND outbound.leg_no = inbound.leg_no + 1
 AND outbound.origin_airport = inbound.destination_airport
