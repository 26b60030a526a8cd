SELECT aircraft_key, tail_number, (row_number() OVER history)::INT AS version_no,
       (count(*) OVER (PARTITION BY tail_number))::INT AS versions,
       valid_from, valid_to, is_active, engine_type, airline_owner,
       if(version_no = 1, 'first', ['none', 'engine', 'owner', 'both'][
           1 + (engine_type IS DISTINCT FROM lag(engine_type) OVER history)::INT
             + 2 * (airline_owner IS DISTINCT FROM lag(airline_owner) OVER history)::INT]) AS change_kind
FROM aircraft_versions
WINDOW history AS (PARTITION BY tail_number ORDER BY valid_from, aircraft_key)
