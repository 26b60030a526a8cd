SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY member_key DESC))::INT AS recency,
       member_key, business_key, label
FROM (
    SELECT 'airport' AS dimension, airport_id AS member_key, iata_code AS business_key, airport_name AS label
    FROM airports
    UNION ALL SELECT 'airline', airline_id, iata_code, airline_name FROM airlines
    UNION ALL SELECT 'aircraft', aircraft_key, tail_number, model_name FROM aircraft_versions
)
QUALIFY recency <= if(dimension = 'aircraft', 10, 5)
