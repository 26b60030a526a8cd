SELECT coalesce(iata_code, 'UNK') AS airport_code, count(*) AS turnarounds, avg(ground_mins) AS mean_ground_mins,
       count(*) FILTER (ground_mins > 75) AS bottlenecks, bottlenecks / count(*) AS bottleneck_share
FROM turnarounds turn LEFT JOIN airports ON iata_code = turn.airport_code
GROUP BY 1
