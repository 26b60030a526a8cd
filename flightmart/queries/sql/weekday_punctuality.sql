SELECT (dayofweek(day) + 1)::INT AS day_of_week, dayname(day) AS day_name, isodow(day) > 5 AS is_weekend,
       if(arr_time_key < 0, 'Unknown', ['Night', 'Morning', 'Afternoon', 'Evening'][arr_time_key // 600 + 1])
           AS time_period,
       count(*) AS legs, avg((NOT is_delayed AND NOT is_cancelled)::INT) AS on_time_rate,
       avg(arrival_delay) FILTER (NOT cancelled) AS mean_arr_delay_mins
FROM (SELECT *, strptime(date_key::VARCHAR, '%Y%m%d') AS day FROM flight_fact) JOIN flights USING (flight_id)
GROUP BY 1, 2, 3, 4
