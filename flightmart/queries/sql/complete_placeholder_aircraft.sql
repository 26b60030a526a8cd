SELECT aircraft_key, plane.tail_number,
       coalesce(new_manufacturer, manufacturer) AS manufacturer, coalesce(new_model, model_name) AS model_name,
       if(source.tail_number IS NULL, year_manufactured, new_year) AS year_manufactured,
       coalesce(new_engine, engine_type) AS engine_type,
       if(source.tail_number IS NULL, airline_owner, new_owner) AS airline_owner,
       valid_from, valid_to, is_active, source.tail_number IS NOT NULL AS completed
FROM aircraft_versions plane LEFT JOIN aircraft_changes source ON source.tail_number = plane.tail_number
WHERE plane.manufacturer = 'Mock Manufacturer'
