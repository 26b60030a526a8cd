SELECT origin_state, dest_state, airline_name, engine_type, count(*) AS legs,
       sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins, sum(loss)::DECIMAL(20, 2) AS loss_usd
FROM fact_legs
WHERE quarter(flight_date) IN (2, 3) AND scheduled_departure BETWEEN 1200 AND 2359 AND scheduled_departure % 100 < 60
GROUP BY ALL
