SELECT airport_role, (3 - bit_count(grouping(state, city, airport_code)))::INT AS depth, state, city, airport_code,
       count(*) AS legs, sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins,
       sum(loss)::DECIMAL(20, 2) AS loss_usd
FROM (
    SELECT *, unnest(['origin', 'destination']) AS airport_role, unnest([origin_state, dest_state]) AS state,
           unnest([origin_city, dest_city]) AS city, unnest([origin_code, dest_code]) AS airport_code
    FROM fact_legs
)
GROUP BY airport_role, ROLLUP (state, city, airport_code)
