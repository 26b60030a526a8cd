SELECT airport_code, count(*) AS stops FROM ground_stops WHERE outbound_flight_id IS NOT NULL GROUP BY ALL
