-- Each source aircraft, with its defaults, beside its current version.
SELECT source.tail_number,
       coalesce(source.manufacturer, 'Unknown Manufacturer') AS new_manufacturer,
       coalesce(source.model_name, 'Unknown Model') AS new_model,
       source.year_manufactured AS new_year,
       coalesce(source.engine_type, 'Unknown') AS new_engine,
       source.airline_owner AS new_owner,
       plane.aircraft_key AS current_key, plane.valid_from AS current_from,
       plane.manufacturer = 'Mock Manufacturer' AS is_placeholder,
       plane.manufacturer IS DISTINCT FROM new_manufacturer AS manufacturer_differs,
       plane.model_name IS DISTINCT FROM new_model AS model_differs,
       plane.year_manufactured IS DISTINCT FROM new_year AS year_differs,
       plane.engine_type IS DISTINCT FROM new_engine AS engine_differs,
       plane.airline_owner IS DISTINCT FROM new_owner AS owner_differs
FROM aircraft source
LEFT JOIN (
    SELECT * FROM aircraft_versions WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY aircraft_key DESC) = 1
) plane ON plane.tail_number = source.tail_number
