SELECT airline_code, flight_month::INT AS month_number, count(*) AS legs,
       count(*) FILTER (arrival_delay >= 15) AS delayed_legs,
       sum(loss)::DECIMAL(20, 2) AS loaded_loss_usd,
       (74.24 * sum(if(arrival_delay >= 15, arrival_delay, 0))::BIGINT)::DECIMAL(20, 2) AS delay_only_loss_usd,
       (delay_only_loss_usd - loaded_loss_usd)::DECIMAL(20, 2) AS difference_usd
FROM fact_legs
GROUP BY 1, 2
