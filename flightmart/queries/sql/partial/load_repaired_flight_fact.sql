SELECT flight_id, date_key, tail AS tail_number,
       CASE WHEN version_key IS NOT NULL THEN 'version'
            WHEN tail IS NOT NULL AND tail NOT IN (SELECT tail_number FROM aircraft_versions) THEN 'placeholder'
            ELSE 'unknown' END AS aircraft_match,
       version_key,
       coalesce((SELECT airport_id FROM airports WHERE iata_code = left(origin_airport, 3)), -1) AS origin_airport_key,
       coalesce((SELECT airport_id FROM airports WHERE iata_code = left(destination_airport, 3)), -1)
           AS dest_airport_key,
       coalesce((SELECT airline_id FROM airlines WHERE iata_code = airline_code), -1) AS airline_key,
       greatest(airline_delay, 0)::INT AS carrier_delay_mins, loss AS estimated_loss_usd
FROM (
    SELECT *, (SELECT max(aircraft_key) FROM aircraft_versions plane
               WHERE plane.tail_number = tail AND flight_date BETWEEN valid_from AND valid_to) AS version_key
    FROM (SELECT *, regexp_replace(tail_number, '^([0-9])', 'N\1') AS tail FROM calendar_legs)
    WHERE NOT (cancelled AND arrival_time IS NOT NULL)
)
