SELECT flight_id, flight_year, flight_month, flight_day, airline_code, tail_number, origin_airport,
       destination_airport, arrival_delay, cancelled, updated_date,
       CASE WHEN original_date IS NULL THEN 'inserted' WHEN updated_date > original_date THEN 'updated' ELSE 'kept' END
           AS outcome
FROM standing_flights LEFT JOIN (SELECT flight_id, updated_date AS original_date FROM flights) USING (flight_id)
