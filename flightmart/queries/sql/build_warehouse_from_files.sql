-- With the files in place of the source tables:
-- flights := SELECT row_number() OVER () AS flight_id, * FROM sized_flights WHERE largest_used < 1e7
-- airports := SELECT row_number() OVER () AS airport_id, * FROM ingested_airports
-- airlines := SELECT row_number() OVER () AS airline_id, * FROM ingested_airlines
-- aircraft_versions := SELECT * FROM first_aircraft_versions
SELECT month_number::INT AS month_number,
       (SELECT count(*) FROM flight_fact WHERE date_key // 100 = month_key) AS fact_legs,
       (SELECT coalesce(sum(estimated_loss_usd), 0)::DECIMAL(20, 2) FROM flight_fact
        WHERE date_key // 100 = month_key) AS loss_usd,
       (SELECT count(*) FROM daily_fact WHERE date_key // 100 = month_key) AS snapshot_rows,
       (SELECT coalesce(sum(daily_flight_count), 0)::BIGINT FROM daily_fact
        WHERE date_key // 100 = month_key) AS snapshot_legs,
       (SELECT count(*) FROM turnaround_fact WHERE arrival_date_key // 100 = month_key) AS turnarounds,
       (SELECT coalesce(sum(variance_mins), 0)::BIGINT FROM turnaround_fact
        WHERE arrival_date_key // 100 = month_key) AS variance_mins
FROM (SELECT range AS month_number, 201500 + range AS month_key FROM range(1, 13))
