SELECT DISTINCT tail_number, 'Mock Manufacturer' AS manufacturer, 'Mock Model' AS model_name,
       'Unknown' AS engine_type, 'UN' AS airline_owner,
       DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_active
FROM flights ANTI JOIN aircraft_versions USING (tail_number)
WHERE tail_number IS NOT NULL
