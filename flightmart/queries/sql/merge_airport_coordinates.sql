WITH member AS (
    SELECT * REPLACE (round(latitude, 4) AS latitude, round(longitude, 4) AS longitude) FROM airports
), newer AS (
    SELECT * REPLACE (round(latitude, 4) AS latitude, round(longitude, 4) AS longitude) FROM ingested_airports
)
SELECT iata_code AS airport_code, coalesce(member.airport_name, newer.airport_name) AS airport_name,
       coalesce(member.city, newer.city) AS city, coalesce(member.state, newer.state) AS state,
       if(newer.iata_code IS NULL, member.latitude, newer.latitude)::DECIMAL(8, 4) AS latitude,
       if(newer.iata_code IS NULL, member.longitude, newer.longitude)::DECIMAL(9, 4) AS longitude,
       CASE WHEN member.iata_code IS NULL THEN 'inserted'
            WHEN newer.iata_code IS NULL THEN 'unchanged'
            WHEN member.latitude IS DISTINCT FROM newer.latitude
              OR member.longitude IS DISTINCT FROM newer.longitude THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM member FULL JOIN newer USING (iata_code)
