SELECT ints[1]::SMALLINT AS flight_year, ints[2]::SMALLINT AS flight_month, ints[3]::SMALLINT AS flight_day,
       ints[4]::SMALLINT AS day_of_week, upper(texts[5]) AS airline_code, ints[6] AS flight_number,
       upper(texts[7]) AS tail_number, upper(texts[8]) AS origin_airport, upper(texts[9]) AS destination_airport,
       ints[10] AS scheduled_departure, nullif(ints[11], 0) AS departure_time, doubles[12] AS departure_delay,
       doubles[13] AS taxi_out, ints[14] AS wheels_off, doubles[15] AS scheduled_time, doubles[16] AS elapsed_time,
       doubles[17] AS air_time, doubles[18] AS distance, ints[19] AS wheels_on, doubles[20] AS taxi_in,
       ints[21] AS scheduled_arrival, ints[22] AS arrival_time, doubles[23] AS arrival_delay,
       ints[24] <> 0 AS diverted, ints[25] <> 0 AS cancelled, upper(texts[26]) AS cancellation_reason,
       doubles[27] AS air_system_delay, doubles[28] AS security_delay, doubles[29] AS airline_delay,
       doubles[30] AS late_aircraft_delay, doubles[31] AS weather_delay
FROM (
    SELECT * FROM flight_fields WHERE line_no > 1
    QUALIFY count(*) FILTER (outcome = 'malformed') OVER (PARTITION BY file_name) <= 2000
)
WHERE outcome = 'loaded'
