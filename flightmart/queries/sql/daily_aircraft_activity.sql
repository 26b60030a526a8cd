SELECT tail_number, flight_date, count(*) AS flight_count, sum(coalesce(air_time, 0))::BIGINT AS air_time_mins,
       sum(coalesce(airline_delay, 0))::BIGINT AS carrier_delay_mins,
       count(*) FILTER (airline_delay > 0) AS tech_incident_count
FROM calendar_legs
GROUP BY 1, 2
