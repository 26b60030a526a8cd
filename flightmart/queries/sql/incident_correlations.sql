SELECT scope, manufacturer, tails, if(abs(COLUMNS('_corr')) < 1e-9, 0, COLUMNS('_corr'))
FROM (
    SELECT if(grouping(manufacturer) = 1, 'fleet', 'manufacturer') AS scope, manufacturer, count(*) AS tails,
           if(least(count(DISTINCT age), count(DISTINCT incident_rate)) > 1, corr(age, incident_rate), NULL)
               AS age_rate_corr,
           if(least(count(DISTINCT flight_hours), count(DISTINCT incident_rate)) > 1,
              corr(flight_hours, incident_rate), NULL) AS hours_rate_corr,
           if(least(count(DISTINCT flight_hours), count(DISTINCT incidents)) > 1, corr(flight_hours, incidents), NULL)
               AS hours_incidents_corr
    FROM aircraft_health
    GROUP BY ROLLUP (manufacturer)
    HAVING tails > 0
)
