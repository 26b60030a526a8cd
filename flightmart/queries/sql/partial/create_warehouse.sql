SELECT table_name, kind, seeds::BIGINT AS seeded_rows, (seeds + members)::BIGINT AS row_count
FROM (
    VALUES ('dim_date', 'dimension', 1, 0), ('dim_time', 'dimension', 1, 0),
           ('dim_airport', 'dimension', 1, (SELECT count(*) FROM airports WHERE iata_code <> 'UNK')),
           ('dim_airline', 'dimension', 1, (SELECT count(*) FROM airlines WHERE iata_code <> 'UN')),
           ('dim_aircraft', 'dimension', 1, (SELECT count(*) FROM aircraft_versions)),
           ('fact_flight', 'fact', 0, 0), ('fact_aircraft_daily', 'fact', 0, 0), ('fact_turnaround', 'fact', 0, 0),
           ('dim_audit', 'control', 2, 0), ('marks', 'control', 3, 0)
) listed (table_name, kind, seeds, members)
