WITH keys AS (
    SELECT entity, 'file' AS layer,
           nullif(upper(trim(replace(split_part(line_text, ',', 1), chr(13), ''), ' ')), '') AS business_key
    FROM (SELECT 'airport' AS entity, * FROM airport_lines UNION ALL SELECT 'airline', * FROM airline_lines)
    WHERE line_no > 1
    UNION ALL SELECT 'airport', 'source', iata_code FROM airports
    UNION ALL SELECT 'airline', 'source', iata_code FROM airlines
    UNION ALL SELECT 'aircraft', 'source', tail_number FROM aircraft
    UNION ALL SELECT 'aircraft', 'staging', tail_number FROM aircraft_staging
    UNION ALL SELECT 'aircraft', 'dimension', tail_number FROM aircraft_versions
), counts AS (
    SELECT layers.entity, layers.layer, count(own.layer) AS row_count,
           count(DISTINCT own.business_key) AS distinct_keys, count(DISTINCT source.business_key) AS shared_keys
    FROM (VALUES ('airport', 'file'), ('airport', 'source'), ('airline', 'file'), ('airline', 'source'),
                 ('aircraft', 'source'), ('aircraft', 'staging'), ('aircraft', 'dimension')) layers (entity, layer)
    LEFT JOIN keys own USING (entity, layer)
    LEFT JOIN keys source
      ON source.entity = own.entity AND source.layer = 'source' AND source.business_key = own.business_key
    GROUP BY 1, 2
)
SELECT entity, layer, row_count, distinct_keys, distinct_keys - shared_keys AS extra_keys,
       max(shared_keys) OVER (PARTITION BY entity) - shared_keys AS missing_keys
FROM counts
