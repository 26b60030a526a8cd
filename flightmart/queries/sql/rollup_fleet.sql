SELECT (3 - bit_count(grouping(manufacturer, engine_type, tail_number)))::INT AS depth,
       manufacturer, engine_type, tail_number, count(*) AS legs, sum(coalesce(air_time, 0))::BIGINT AS air_time_mins,
       sum(coalesce(airline_delay, 0))::BIGINT AS carrier_delay_mins
FROM fact_legs
GROUP BY ROLLUP (manufacturer, engine_type, tail_number)
HAVING legs > 0
