-- The legs of 2015 with the aircraft version valid on their date, or -1.
SELECT leg.*,
       coalesce((SELECT max(aircraft_key) FROM aircraft_versions plane
                 WHERE plane.tail_number = leg.tail_number
                   AND leg.flight_date BETWEEN plane.valid_from AND plane.valid_to), -1) AS aircraft_key,
       sum(coalesce(air_time, 0)) OVER (PARTITION BY tail_number ORDER BY flight_date) AS running_air_time
FROM calendar_legs leg
