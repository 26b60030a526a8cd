SELECT iata_code AS airport_code, airport_id AS prior_key, airport_name, city, state,
       round(latitude, 4)::DECIMAL(8, 4) AS latitude, round(longitude, 4)::DECIMAL(9, 4) AS longitude, outcome
FROM (
    SELECT newer.*, airport_id, if(airport_id IS NULL, 'inserted', 'overwritten') AS outcome
    FROM ingested_airports newer LEFT JOIN airports USING (iata_code)
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM airports ANTI JOIN ingested_airports USING (iata_code)
)
WHERE iata_code <> 'UNK'
UNION ALL SELECT 'UNK', -1, 'Unknown Airport', 'Unknown City', 'UN', NULL, NULL, 'kept'
