SELECT flight_id, if(year(flight_date) = 2015, strftime(flight_date, '%Y%m%d')::INT, -1) AS date_key,
       coalesce((SELECT airport_id FROM airports WHERE iata_code = left(origin_airport, 3)), -1) AS origin_airport_key,
       coalesce((SELECT airport_id FROM airports WHERE iata_code = left(destination_airport, 3)), -1)
           AS dest_airport_key,
       coalesce((SELECT airline_id FROM airlines WHERE iata_code = airline_code), -1) AS airline_key,
       coalesce((SELECT min(aircraft_key) FROM aircraft_versions WHERE tail_number = leg.tail_number), -1)
           AS first_aircraft_key,
       coalesce((SELECT max(aircraft_key) FROM aircraft_versions WHERE tail_number = leg.tail_number AND is_active), -1)
           AS current_aircraft_key,
       coalesce((SELECT max(aircraft_key) FROM aircraft_versions
                 WHERE tail_number = leg.tail_number AND flight_date BETWEEN valid_from AND valid_to), -1)
           AS as_of_aircraft_key
FROM dated_legs leg
