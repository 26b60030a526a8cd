SELECT coalesce(season, 0)::INT AS quarter, count(*) AS days, sum(volume)::BIGINT AS legs,
       sum(delay)::BIGINT AS delay_mins,
       CASE WHEN least(count(DISTINCT volume), count(DISTINCT delay)) < 2 THEN NULL
            WHEN abs(corr(volume, delay)) < 1e-9 THEN 0 ELSE corr(volume, delay) END AS correlation
FROM (
    SELECT quarter(flight_date) AS season, count(*) AS volume, sum(coalesce(airline_delay, 0)) AS delay
    FROM calendar_legs GROUP BY flight_date
)
GROUP BY ROLLUP (season)
HAVING count(*) > 0
