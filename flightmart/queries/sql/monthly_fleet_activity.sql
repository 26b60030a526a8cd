SELECT flight_month::INT AS month_number, monthname(flight_date) AS month_name,
       count(DISTINCT (aircraft_key, flight_date)) AS snapshot_rows, count(*) AS legs,
       sum(coalesce(airline_delay, 0))::BIGINT AS delay_mins, sum(coalesce(air_time, 0))::BIGINT AS air_time_mins
FROM snapshot_legs
GROUP BY 1, 2
