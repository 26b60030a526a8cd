SELECT tail_number, age, flight_hours, incident_rate FROM aircraft_health
