SELECT *, CASE WHEN year_manufactured BETWEEN 2011 AND 2015 THEN '<5'
               WHEN year_manufactured BETWEEN 2000 AND 2010 THEN '5-15'
               WHEN year_manufactured < 2000 THEN '>15' ELSE 'Unknown' END AS age_band
FROM dated_aircraft_versions
