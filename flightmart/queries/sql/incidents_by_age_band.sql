SELECT CASE WHEN year_manufactured BETWEEN 2011 AND 2015 THEN '<5'
            WHEN year_manufactured BETWEEN 2000 AND 2010 THEN '5-15'
            WHEN year_manufactured < 2000 THEN '>15' ELSE 'Unknown' END AS age_band,
       coalesce(engine_type, 'Unknown') AS engine_type,
       count(DISTINCT leg.tail_number) AS tails, count(*) AS legs, count(*) FILTER (airline_delay > 0) AS incidents,
       sum(coalesce(air_time, 0)) / 60 AS flight_hours, incidents / legs AS incident_rate
FROM snapshot_legs leg LEFT JOIN aircraft_versions USING (aircraft_key)
GROUP BY 1, 2
