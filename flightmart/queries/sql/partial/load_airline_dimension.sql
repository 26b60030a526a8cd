SELECT iata_code AS airline_code, airline_id AS prior_key,
       coalesce(newer.airline_name, member.airline_name) AS airline_name,
       if(airline_id IS NULL, -2, -1) AS insert_audit_key,
       if(newer.airline_name <> member.airline_name, -2, -1) AS update_audit_key
FROM airlines member FULL JOIN ingested_airlines newer USING (iata_code)
WHERE iata_code <> 'UN'
UNION ALL SELECT 'UN', -1, 'Unknown Airline', -1, -1
