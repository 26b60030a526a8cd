SELECT * FROM ground_stops
