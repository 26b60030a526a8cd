-- One full load of three years:
-- calendar_years := SELECT range::INT AS year FROM range(2014, 2017)
-- airports := SELECT * FROM airports WHERE iata_code <> 'UNK'
-- airlines := SELECT * FROM airlines WHERE iata_code <> 'UN'
-- aircraft_versions := SELECT * FROM refreshed_versions
WITH amounts AS (
    SELECT date_key // 100 AS month_key, 1 AS leg, estimated_loss_usd FROM flight_fact
    UNION ALL BY NAME SELECT date_key // 100 AS month_key, daily_flight_count, cumulative_flight_hours FROM daily_fact
    UNION ALL BY NAME SELECT arrival_date_key // 100 AS month_key, variance_mins FROM turnaround_fact
), months AS (
    SELECT year, range::INT AS month_number, year * 100 + range AS month_key FROM calendar_years, range(1, 13)
)
SELECT year, month_number, day(last_day(make_date(year, month_number, 1)))::INT AS calendar_days,
       count(leg) AS fact_legs, coalesce(sum(estimated_loss_usd), 0)::DECIMAL(20, 2) AS loss_usd,
       count(daily_flight_count) AS snapshot_rows, coalesce(sum(daily_flight_count), 0)::BIGINT AS snapshot_legs,
       coalesce(sum(cumulative_flight_hours), 0)::DECIMAL(20, 2) AS running_hours,
       count(variance_mins) AS turnarounds, coalesce(sum(variance_mins), 0)::BIGINT AS variance_mins
FROM months LEFT JOIN amounts USING (month_key)
GROUP BY 1, 2
