-- One observation per flown tail whose latest version has a plausible build year.
SELECT tail_number, manufacturer, (2015 - year_manufactured::INT) AS age,
       sum(coalesce(air_time, 0)) / 60 AS flight_hours,
       count(*) FILTER (airline_delay > 0) AS incidents,
       incidents / count(*) AS incident_rate
FROM calendar_legs
JOIN (
    SELECT * FROM aircraft_versions
    QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY aircraft_key DESC) = 1
) USING (tail_number)
WHERE year_manufactured <= 2015
GROUP BY 1, 2, 3
