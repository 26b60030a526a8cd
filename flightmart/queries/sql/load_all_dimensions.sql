SELECT 'dim_date' AS dimension, 366::BIGINT AS members, 1::BIGINT AS unknown_members
UNION ALL SELECT 'dim_time', 1441, 1
UNION ALL SELECT 'dim_airport', count(*) + 1, 1 FROM airports WHERE iata_code <> 'UNK'
UNION ALL SELECT 'dim_airline', count(*) + 1, 1 FROM airlines WHERE iata_code <> 'UN'
UNION ALL SELECT 'dim_aircraft', count(*) + 1, 1 FROM dated_aircraft_versions
