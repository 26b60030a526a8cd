WITH changed AS (
    SELECT * FROM aircraft_changes WHERE current_key IS NULL OR owner_differs OR engine_differs OR model_differs
)
SELECT tail_number, aircraft_key AS prior_key, manufacturer, model_name, year_manufactured, engine_type, airline_owner,
       valid_from, valid_to, is_active AND tail_number NOT IN (SELECT tail_number FROM changed) AS is_active
FROM aircraft_versions
UNION ALL
SELECT tail_number, NULL, new_manufacturer, new_model, new_year, new_engine, new_owner,
       DATE '1900-01-01', DATE '9999-12-31', true
FROM changed
