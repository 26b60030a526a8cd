-- Each leg that inherits a delay, with the leg and cause at the start of its chain.
WITH RECURSIVE links AS (
    SELECT leg.flight_id, earlier.flight_id AS earlier_id
    FROM flown_legs leg
    JOIN flown_legs earlier ON earlier.tail_number = leg.tail_number AND earlier.leg_no = leg.leg_no - 1
    WHERE leg.late_aircraft_delay > 0 AND earlier.arrival_delay > 0
      AND leg.origin_airport = earlier.destination_airport
), chains (flight_id, root_flight_id, depth) AS (
    SELECT flight_id, earlier_id, 1 FROM links WHERE earlier_id NOT IN (SELECT flight_id FROM links)
    UNION ALL
    SELECT links.flight_id, root_flight_id, depth + 1 FROM chains JOIN links ON links.earlier_id = chains.flight_id
), causes AS (
    SELECT flight_id AS root_flight_id,
           CASE greatest(airline_delay, weather_delay, air_system_delay, security_delay, 0)
                WHEN 0 THEN 'none' WHEN airline_delay THEN 'carrier' WHEN weather_delay THEN 'weather'
                WHEN air_system_delay THEN 'nas' ELSE 'security' END AS root_cause
    FROM flights
)
SELECT flight_id, tail_number, root_flight_id, depth, late_aircraft_delay::INT AS inherited_mins, root_cause
FROM chains JOIN flights USING (flight_id) JOIN causes USING (root_flight_id)
