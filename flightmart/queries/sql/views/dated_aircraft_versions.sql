-- The aircraft versions after a dated merge that takes effect on 1 January 2016.
WITH changes AS (
    SELECT *,
           coalesce((engine_differs OR owner_differs) AND current_from >= DATE '2016-01-01', false) AS corrects,
           current_key IS NULL OR (engine_differs OR owner_differs) AND NOT corrects AS opens
    FROM aircraft_changes
)
SELECT plane.tail_number, aircraft_key AS prior_key,
       coalesce(new_manufacturer, manufacturer) AS manufacturer, coalesce(new_model, model_name) AS model_name,
       if(changes.tail_number IS NULL, year_manufactured, new_year) AS year_manufactured,
       if(corrects AND aircraft_key = current_key, new_engine, engine_type) AS engine_type,
       if(corrects AND aircraft_key = current_key, new_owner, airline_owner) AS airline_owner,
       valid_from, if(opens AND is_active, least(valid_to, DATE '2015-12-31'), valid_to) AS valid_to,
       if(opens, false, is_active) AS is_active
FROM aircraft_versions plane LEFT JOIN changes ON changes.tail_number = plane.tail_number
UNION ALL
SELECT tail_number, NULL, new_manufacturer, new_model, new_year, new_engine, new_owner,
       if(tail_number IN (SELECT tail_number FROM aircraft_versions), DATE '2016-01-01', DATE '1900-01-01'),
       DATE '9999-12-31', true
FROM changes WHERE opens
