-- The legs that were really flown, placed in time and numbered per tail.
SELECT *,
       if(same_day_arrival < departure, same_day_arrival + INTERVAL 1 DAY, same_day_arrival) AS arrival,
       row_number() OVER (PARTITION BY tail_number ORDER BY departure, flight_id) AS leg_no
FROM (
    SELECT *,
           flight_date + to_minutes(coalesce(
               scheduled_departure // 100 * 60 + scheduled_departure % 100 + departure_delay::INT,
               departure_time // 100 * 60 + departure_time % 100)) AS departure,
           departure::DATE + to_minutes(arrival_time // 100 * 60 + arrival_time % 100) AS same_day_arrival
    FROM dated_legs
    WHERE NOT cancelled AND tail_number IS NOT NULL AND flight_date IS NOT NULL
      AND departure_time IS NOT NULL AND arrival_time IS NOT NULL
)
