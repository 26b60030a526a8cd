SELECT (3 - bit_count(grouping(time_period, hour, minute)))::INT AS depth, time_period, hour, minute,
       count(*) AS legs, sum(dep_delay_mins)::BIGINT AS dep_delay_mins, sum(arr_delay_mins)::BIGINT AS arr_delay_mins
FROM (
    SELECT *, if(dep_time_key < 0, -1, dep_time_key // 100)::INT AS hour,
           if(dep_time_key < 0, -1, dep_time_key % 100)::INT AS minute,
           if(hour < 0, 'Unknown', ['Night', 'Morning', 'Afternoon', 'Evening'][hour // 6 + 1]) AS time_period
    FROM flight_fact
)
GROUP BY ROLLUP (time_period, hour, minute)
HAVING legs > 0
