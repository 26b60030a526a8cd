-- The ingested legs with the largest amount that the facts take from each, and the largest of all.
SELECT *,
       greatest(0, abs(distance), abs(air_time), abs(departure_delay), abs(arrival_delay), abs(air_system_delay),
                abs(security_delay), abs(airline_delay), abs(late_aircraft_delay), abs(weather_delay)) AS largest_used,
       greatest(largest_used, abs(taxi_out), abs(taxi_in), abs(scheduled_time), abs(elapsed_time)) AS largest
FROM ingested_flights
