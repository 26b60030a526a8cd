-- The carriers after the delivered list has renamed and added some.
SELECT row_number() OVER (ORDER BY iata_code) AS airline_id, iata_code,
       coalesce(newer.airline_name, older.airline_name) AS airline_name
FROM airlines older FULL JOIN ingested_airlines newer USING (iata_code)
WHERE iata_code <> 'UN'
