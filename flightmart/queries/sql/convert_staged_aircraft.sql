WITH typed AS (
    SELECT stage_id,
           if(length(tail_number) <= 10, tail_number, NULL) AS tail_number,
           if(length(manufacturer) <= 50, manufacturer, NULL) AS manufacturer,
           if(length(model_name) <= 50, model_name, NULL) AS model_name,
           try_cast(regexp_extract(year_manufactured, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS year_manufactured,
           if(length(engine_type) <= 30, engine_type, NULL) AS engine_type,
           try_cast(regexp_extract(no_engines, '^ *([+-]?[0-9]+) *$', 1) AS UTINYINT)::SMALLINT AS no_engines,
           try_cast(regexp_extract(no_seats, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS no_seats,
           if(length(airline_owner) <= 2, airline_owner, NULL) AS airline_owner
    FROM aircraft_staging
)
SELECT typed.*, nullif(concat_ws(',',
    if(typed.tail_number IS NULL AND raw.tail_number IS NOT NULL, 'tail_number', NULL),
    if(typed.manufacturer IS NULL AND raw.manufacturer IS NOT NULL, 'manufacturer', NULL),
    if(typed.model_name IS NULL AND raw.model_name IS NOT NULL, 'model_name', NULL),
    if(typed.year_manufactured IS NULL AND trim(raw.year_manufactured, ' ') <> '', 'year_manufactured', NULL),
    if(typed.engine_type IS NULL AND raw.engine_type IS NOT NULL, 'engine_type', NULL),
    if(typed.no_engines IS NULL AND trim(raw.no_engines, ' ') <> '', 'no_engines', NULL),
    if(typed.no_seats IS NULL AND trim(raw.no_seats, ' ') <> '', 'no_seats', NULL),
    if(typed.airline_owner IS NULL AND raw.airline_owner IS NOT NULL, 'airline_owner', NULL)), '') AS bad_columns
FROM typed JOIN aircraft_staging raw USING (stage_id)
