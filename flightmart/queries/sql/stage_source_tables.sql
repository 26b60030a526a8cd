SELECT 'airports' AS source_table, iata_code AS business_key,
       unnest(['iata_code', 'airport_name', 'city', 'state', 'country', 'latitude', 'longitude']) AS column_name,
       unnest([iata_code, airport_name, city, state, country, latitude::VARCHAR, longitude::VARCHAR]) AS staged_text
FROM airports
UNION ALL
SELECT 'airlines', iata_code, unnest(['iata_code', 'airline_name']), unnest([iata_code, airline_name]) FROM airlines
UNION ALL
SELECT 'aircraft', tail_number,
       unnest(['tail_number', 'manufacturer', 'model_name', 'year_manufactured', 'engine_type', 'no_engines',
               'no_seats', 'airline_owner']),
       unnest([tail_number, manufacturer, model_name, year_manufactured::VARCHAR, engine_type, no_engines::VARCHAR,
               no_seats::VARCHAR, airline_owner])
FROM aircraft
