SELECT origin_code, dest_code, count(*) AS legs,
       sum(coalesce(distance, 0))::BIGINT AS distance,
       sum(coalesce(air_time, 0))::BIGINT AS air_time_mins,
       sum(coalesce(departure_delay, 0))::BIGINT AS dep_delay_mins,
       sum(coalesce(arrival_delay, 0))::BIGINT AS arr_delay_mins,
       sum(coalesce(weather_delay, 0))::BIGINT AS weather_delay_mins,
       sum(coalesce(airline_delay, 0))::BIGINT AS carrier_delay_mins,
       sum(coalesce(air_system_delay, 0))::BIGINT AS nas_delay_mins,
       sum(coalesce(security_delay, 0))::BIGINT AS security_delay_mins,
       sum(coalesce(late_aircraft_delay, 0))::BIGINT AS late_aircraft_delay_mins,
       sum(loss)::DECIMAL(20, 2) AS loss_usd
FROM fact_legs
GROUP BY 1, 2
