-- The legs of 2015 that every dimension knows, with the attributes of their members.
SELECT leg.*,
       origin.airport_id AS origin_airport_key, origin.iata_code AS origin_code,
       origin.state AS origin_state, origin.city AS origin_city,
       dest.airport_id AS dest_airport_key, dest.iata_code AS dest_code,
       dest.state AS dest_state, dest.city AS dest_city,
       carrier.airline_id AS airline_key, carrier.airline_name,
       plane.aircraft_key, plane.manufacturer, plane.engine_type
FROM calendar_legs leg
JOIN airports origin ON origin.iata_code = left(leg.origin_airport, 3)
JOIN airports dest ON dest.iata_code = left(leg.destination_airport, 3)
JOIN airlines carrier ON carrier.iata_code = leg.airline_code
JOIN (
    SELECT * FROM aircraft_versions QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY aircraft_key) = 1
) plane ON plane.tail_number = leg.tail_number
