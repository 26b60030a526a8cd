WITH RECURSIVE routes AS (
    SELECT origin_airport, destination_airport, count(*) AS legs
    FROM flights
    WHERE NOT cancelled AND origin_airport <> destination_airport
      AND origin_airport IN (SELECT iata_code FROM airports)
      AND destination_airport IN (SELECT iata_code FROM airports)
    GROUP BY ALL
), nodes AS (
    SELECT code, sum(legs)::BIGINT AS departures, count(*) OVER () AS size
    FROM (SELECT unnest([origin_airport, destination_airport]) AS code, unnest([legs, 0]) AS legs FROM routes)
    GROUP BY code
), transitions AS (
    SELECT giver.code AS giver, taker.code AS taker, giver.size,
           if(giver.departures = 0, 1 / giver.size, coalesce(legs, 0) / giver.departures) AS share
    FROM nodes giver JOIN nodes taker USING (size)
    LEFT JOIN routes ON origin_airport = giver.code AND destination_airport = taker.code
), scores (iteration, code, score) AS (
    SELECT 0, code, 1 / size FROM nodes
    UNION ALL
    SELECT iteration + 1, taker, 0.15 / size + 0.85 * sum(score * share)
    FROM scores JOIN transitions ON giver = code
    WHERE iteration < 20
    GROUP BY iteration, taker, size
)
SELECT code AS airport_code, departures, score FROM scores JOIN nodes USING (code) WHERE iteration = 20
