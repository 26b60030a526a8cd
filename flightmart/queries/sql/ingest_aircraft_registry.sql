SELECT * EXCLUDE (aircraft_key, valid_from, valid_to, is_active) FROM first_aircraft_versions
