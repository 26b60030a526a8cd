-- Flight rows with their date, which is null if it is impossible.
SELECT *,
       CASE WHEN flight_year BETWEEN 1 AND 9999 THEN try(make_date(flight_year, flight_month, flight_day)) END
           AS flight_date,
       concat_ws('-', airline_code, flight_number, flight_year, flight_month, flight_day) AS bk_flight_dated,
       (75 * coalesce(arrival_delay, 0) + if(cancelled, 5000, 0))::DECIMAL(12, 2) AS loss
FROM flights
