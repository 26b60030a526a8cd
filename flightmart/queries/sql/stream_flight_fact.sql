SELECT flight_id, date_key, dep_time_key, arr_time_key, origin_airport_key, dest_airport_key, airline_key,
       aircraft_key, arr_delay_mins, is_delayed, is_cancelled, estimated_loss_usd
FROM flight_fact
