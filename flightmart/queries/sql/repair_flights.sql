WITH repaired AS (
    SELECT flight_id, regexp_replace(tail_number, '^([0-9])', 'N\1') AS tail_number,
           nullif(departure_time, 0) AS departure_time, if(airline_delay < 0, 0, airline_delay) AS airline_delay,
           coalesce(departure_delay, 0) AS departure_delay, coalesce(arrival_delay, 0) AS arrival_delay
    FROM flights
)
SELECT repaired.*,
       (repaired.tail_number IS DISTINCT FROM leg.tail_number)::INT
       + (repaired.departure_time IS DISTINCT FROM leg.departure_time)::INT
       + (repaired.airline_delay IS DISTINCT FROM leg.airline_delay)::INT
       + (repaired.departure_delay IS DISTINCT FROM leg.departure_delay)::INT
       + (repaired.arrival_delay IS DISTINCT FROM leg.arrival_delay)::INT AS repairs
FROM repaired JOIN flights leg USING (flight_id)
