SELECT grouping(airline_code, origin_state, quarter)::INT AS totalled, airline_code, origin_state, quarter,
       count(*) AS legs, sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins,
       sum(loss)::DECIMAL(20, 2) AS loss_usd
FROM (SELECT *, quarter(flight_date)::INT AS quarter FROM fact_legs)
GROUP BY CUBE (airline_code, origin_state, quarter)
HAVING legs > 0
