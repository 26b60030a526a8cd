-- The airports after the delivered list has overwritten and added some.
SELECT row_number() OVER (ORDER BY iata_code) AS airport_id, iata_code, coalesce(newer.city, older.city) AS city,
       coalesce(newer.state, older.state) AS state
FROM airports older FULL JOIN ingested_airports newer USING (iata_code)
WHERE iata_code <> 'UNK'
