SELECT outbound_flight_id, * EXCLUDE (outbound_flight_id) FROM ground_stops WHERE outbound_flight_id IS NOT NULL
