SELECT airline_code, origin_code, count(*) AS legs
FROM fact_legs WHERE NOT cancelled AND arrival_delay IS NOT NULL
GROUP BY ALL
