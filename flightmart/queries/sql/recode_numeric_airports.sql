WITH places AS (
    SELECT airline_code, flight_number, 'origin' AS side, origin_airport AS code FROM flights
    UNION SELECT airline_code, flight_number, 'destination', destination_airport FROM flights
), recodings AS (
    SELECT numeric_id, any_value(airport_code) AS airport_code
    FROM (
        SELECT own.code AS numeric_id, other.code AS airport_code
        FROM places own JOIN places other USING (airline_code, flight_number, side)
        WHERE regexp_full_match(own.code, '[0-9]+') AND own.code NOT IN (SELECT iata_code FROM airports)
          AND other.code IN (SELECT iata_code FROM airports)
        GROUP BY 1, 2
        QUALIFY rank() OVER (PARTITION BY own.code ORDER BY count(*) DESC) = 1
    )
    GROUP BY 1 HAVING count(*) = 1
)
SELECT flight_id, leg.origin_airport AS stored_origin, leg.destination_airport AS stored_destination,
       coalesce(origin.airport_code, leg.origin_airport) AS origin_airport,
       coalesce(dest.airport_code, leg.destination_airport) AS destination_airport
FROM flights leg
LEFT JOIN recodings origin ON origin.numeric_id = leg.origin_airport
LEFT JOIN recodings dest ON dest.numeric_id = leg.destination_airport
