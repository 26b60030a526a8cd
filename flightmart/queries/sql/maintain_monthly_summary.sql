-- A summary built afresh from the standing rows:
-- flights := SELECT * FROM standing_flights
SELECT flight_month::INT AS month_number, airline_code, origin_code, count(*) AS legs,
       count(*) FILTER (cancelled) AS cancelled_legs, sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins,
       sum(loss)::DECIMAL(20, 2) AS loss_usd
FROM fact_legs
GROUP BY ALL
