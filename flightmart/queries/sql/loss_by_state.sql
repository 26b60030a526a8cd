SELECT origin_state AS state, count(*) AS legs, sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins,
       sum(loss)::DECIMAL(20, 2) AS loss_usd,
       (row_number() OVER (ORDER BY sum(loss) DESC, origin_state))::INT AS loss_rank
FROM fact_legs
GROUP BY origin_state
