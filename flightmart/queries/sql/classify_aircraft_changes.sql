SELECT tail_number, current_key,
       CASE WHEN current_key IS NULL THEN 'new'
            WHEN is_placeholder THEN 'inferred'
            WHEN engine_differs OR owner_differs THEN 'historical'
            WHEN manufacturer_differs OR model_differs OR year_differs THEN 'overwrite'
            ELSE 'unchanged' END AS route,
       if(current_key IS NULL, NULL, nullif(concat_ws(',',
           if(owner_differs, 'airline_owner', NULL), if(engine_differs, 'engine_type', NULL),
           if(manufacturer_differs, 'manufacturer', NULL), if(model_differs, 'model_name', NULL),
           if(year_differs, 'year_manufactured', NULL)), '')) AS changed_columns
FROM aircraft_changes
