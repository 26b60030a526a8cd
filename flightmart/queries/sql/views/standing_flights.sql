-- The latest delivery of each leg. An update wins a tie.
SELECT * EXCLUDE (is_update)
FROM (SELECT *, false AS is_update FROM flights UNION ALL SELECT *, true FROM flight_updates)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_date DESC, is_update DESC) = 1
