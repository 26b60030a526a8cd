-- One version per registered aircraft, valid for all time and owned by its main carrier.
SELECT row_number() OVER (ORDER BY plane.tail_number) AS aircraft_key, plane.*, carrier.airline_code AS airline_owner,
       DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_active
FROM registered_aircraft plane
LEFT JOIN carrier_ranking carrier ON carrier.tail_number = plane.tail_number AND carrier.place = 1
