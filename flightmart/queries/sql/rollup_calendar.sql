SELECT (4 - bit_count(grouping(year, quarter, month_number, day_of_month)))::INT AS depth,
       year, quarter, month_number, day_of_month, count(*) AS legs,
       sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins, sum(loss)::DECIMAL(20, 2) AS loss_usd
FROM (
    SELECT *, flight_year::INT AS year, quarter(flight_date)::INT AS quarter, flight_month::INT AS month_number,
           flight_day::INT AS day_of_month
    FROM fact_legs
)
GROUP BY ROLLUP (year, quarter, month_number, day_of_month)
HAVING legs > 0
