-- One full load of the standing rows:
-- flights := SELECT * FROM standing_flights
SELECT flight_id, date_key, origin_airport_key, dest_airport_key, airline_key, aircraft_key,
       coalesce(arrival_delay, 0)::INT AS arr_delay_mins, loss AS estimated_loss_usd, updated_date,
       1 + (updated_date > TIMESTAMP '2015-07-01')::INT + (updated_date > TIMESTAMP '2016-01-01')::INT AS run_no
FROM fact_legs
