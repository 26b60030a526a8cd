-- Each numeric origin with the listed airport that shares most services with it.
WITH origins AS (
    SELECT DISTINCT airline_code, flight_number, origin_airport FROM flights
), candidates AS (
    SELECT own.origin_airport AS numeric_id, other.origin_airport AS code, count(*) AS services,
           row_number() OVER (PARTITION BY own.origin_airport ORDER BY count(*) DESC, other.origin_airport) AS place
    FROM origins own JOIN origins other USING (airline_code, flight_number)
    WHERE other.origin_airport <> own.origin_airport AND other.origin_airport IN (SELECT iata_code FROM airports)
    GROUP BY 1, 2
)
SELECT numeric_id, legs, max(code) FILTER (place = 1) AS airport_code, coalesce(max(services), 0) AS support,
       coalesce(max(services) FILTER (place = 2), 0) AS runner_up_support
FROM (
    SELECT origin_airport AS numeric_id, count(*) AS legs
    FROM flights WHERE regexp_full_match(origin_airport, '[0-9]+') GROUP BY 1
)
LEFT JOIN candidates USING (numeric_id)
GROUP BY 1, 2
