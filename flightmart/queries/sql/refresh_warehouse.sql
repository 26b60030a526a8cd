-- With the refreshed dimensions in place of the source tables:
-- airports := SELECT * FROM airports WHERE iata_code <> 'UNK'
-- airlines := SELECT * FROM airlines WHERE iata_code <> 'UN'
-- aircraft_versions := SELECT * FROM refreshed_versions
SELECT 'dim_date' AS table_name, 366::BIGINT AS row_count, NULL::BIGINT AS total_minutes
UNION ALL SELECT 'dim_time', 1441, NULL
UNION ALL SELECT 'dim_airport', count(*) + 1, NULL FROM airports
UNION ALL SELECT 'dim_airline', count(*) + 1, NULL FROM airlines
UNION ALL SELECT 'dim_aircraft', count(*) + 1, NULL FROM aircraft_versions
UNION ALL SELECT 'fact_flight', count(*), coalesce(sum(arr_delay_mins), 0)::BIGINT FROM flight_fact
UNION ALL SELECT 'fact_aircraft_daily', count(*), coalesce(sum(daily_air_time), 0)::BIGINT FROM daily_fact
UNION ALL SELECT 'fact_turnaround', count(*), coalesce(sum(variance_mins), 0)::BIGINT FROM turnaround_fact
