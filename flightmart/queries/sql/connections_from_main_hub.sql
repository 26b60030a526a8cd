WITH RECURSIVE routes AS (
    SELECT airline_code, origin_airport, destination_airport, count(*) AS legs
    FROM flights
    WHERE NOT cancelled AND origin_airport <> destination_airport
      AND origin_airport IN (SELECT iata_code FROM airports)
      AND destination_airport IN (SELECT iata_code FROM airports)
    GROUP BY ALL
), served AS (
    SELECT DISTINCT airline_code, unnest([origin_airport, destination_airport]) AS airport_code FROM routes
), hubs AS (
    SELECT airline_code, origin_airport AS hub_code FROM routes GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY airline_code ORDER BY sum(legs) DESC, origin_airport) = 1
), walks (airline_code, airport_code, hops) AS (
    SELECT airline_code, hub_code, 0 FROM hubs
    UNION
    SELECT walks.airline_code, destination_airport, hops + 1
    FROM walks JOIN routes ON routes.airline_code = walks.airline_code AND origin_airport = airport_code
    WHERE hops < (SELECT count(*) FROM airports)
)
SELECT airline_code, airport_code, hub_code, min(hops) AS hops
FROM served JOIN hubs USING (airline_code) LEFT JOIN walks USING (airline_code, airport_code)
GROUP BY ALL
