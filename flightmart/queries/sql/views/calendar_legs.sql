-- The legs dated within the calendar.
SELECT *, strftime(flight_date, '%Y%m%d')::INT AS date_key
FROM dated_legs
WHERE year(flight_date) IN (FROM calendar_years)
