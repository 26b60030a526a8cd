SELECT flight_id, airline_code || '-' || flight_number AS bk_flight_id, bk_flight_dated, date_key,
       (CASE WHEN scheduled_departure = 2400 THEN 0
             WHEN scheduled_departure < 2400 AND scheduled_departure % 100 < 60 THEN scheduled_departure
             ELSE -1 END)::SMALLINT AS dep_time_key,
       (CASE WHEN scheduled_arrival = 2400 THEN 0
             WHEN scheduled_arrival < 2400 AND scheduled_arrival % 100 < 60 THEN scheduled_arrival
             ELSE -1 END)::SMALLINT AS arr_time_key,
       origin_airport_key, dest_airport_key, airline_key, aircraft_key,
       distance::INT AS distance,
       coalesce(air_time, 0)::INT AS air_time_mins,
       coalesce(departure_delay, 0)::INT AS dep_delay_mins,
       coalesce(arrival_delay, 0)::INT AS arr_delay_mins,
       coalesce(weather_delay, 0)::INT AS weather_delay_mins,
       coalesce(airline_delay, 0)::INT AS carrier_delay_mins,
       coalesce(air_system_delay, 0)::INT AS nas_delay_mins,
       coalesce(security_delay, 0)::INT AS security_delay_mins,
       coalesce(late_aircraft_delay, 0)::INT AS late_aircraft_delay_mins,
       coalesce(arrival_delay >= 15, false) AS is_delayed,
       cancelled AS is_cancelled, cancellation_reason AS cancellation_code, loss AS estimated_loss_usd
FROM fact_legs
