SELECT relationship, missing_value, count(*) AS legs, min(flight_id) AS first_flight_id
FROM (
    SELECT flight_id, 'date' AS relationship, concat_ws('-', flight_year, flight_month, flight_day) AS missing_value
    FROM dated_legs WHERE year(flight_date) IS DISTINCT FROM 2015
    UNION ALL SELECT flight_id, 'departure_time', scheduled_departure::VARCHAR FROM flights
    WHERE scheduled_departure >= 2400 OR scheduled_departure % 100 >= 60
    UNION ALL SELECT flight_id, 'arrival_time', scheduled_arrival::VARCHAR FROM flights
    WHERE scheduled_arrival >= 2400 OR scheduled_arrival % 100 >= 60
    UNION ALL SELECT flight_id, 'origin', origin_airport FROM flights
    WHERE origin_airport NOT IN (SELECT iata_code FROM airports)
    UNION ALL SELECT flight_id, 'destination', destination_airport FROM flights
    WHERE destination_airport NOT IN (SELECT iata_code FROM airports)
    UNION ALL SELECT flight_id, 'airline', airline_code FROM flights
    WHERE airline_code NOT IN (SELECT iata_code FROM airlines)
    UNION ALL SELECT flight_id, 'aircraft', tail_number FROM flights
    WHERE tail_number IS NOT NULL AND tail_number NOT IN (SELECT tail_number FROM aircraft_versions)
)
GROUP BY ALL
