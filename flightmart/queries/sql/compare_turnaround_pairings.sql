SELECT coalesce(iata_code, 'UNK') AS airport_code, count(ground_mins) AS pairs, count(actual_mins) AS stops,
       avg(ground_mins) AS mean_pair_mins, avg(actual_mins) AS mean_stop_mins
FROM (
    SELECT airport_code, ground_mins FROM turnarounds
    UNION ALL BY NAME
    SELECT airport_code, actual_mins FROM ground_stops WHERE year(arrival_ts) = 2015 AND year(departure_ts) = 2015
) turn
LEFT JOIN airports ON iata_code = turn.airport_code
GROUP BY 1
