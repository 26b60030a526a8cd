SELECT concat_ws('-', airline_code, flight_number, flight_year, flight_month, flight_day) AS bk_flight_dated,
       sum(copies)::BIGINT AS legs, count(DISTINCT (origin_airport, destination_airport)) AS routes,
       legs - count(*) AS surplus_copies, min(first_id) AS first_flight_id
FROM (
    SELECT * EXCLUDE (flight_id, created_date, updated_date), count(*) AS copies, min(flight_id) AS first_id
    FROM flights GROUP BY ALL
)
GROUP BY airline_code, flight_number, flight_year, flight_month, flight_day
HAVING legs > 1
