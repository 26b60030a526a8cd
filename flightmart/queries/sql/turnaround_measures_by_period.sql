SELECT coalesce(iata_code, 'UN') AS airline_code,
       ['Night', 'Morning', 'Afternoon', 'Evening'][hour(arrival_ts) // 6 + 1] AS arrival_period,
       ['Night', 'Morning', 'Afternoon', 'Evening'][hour(departure_ts) // 6 + 1] AS departure_period,
       count(*) AS turnarounds, 45 * count(*) AS planned_mins, sum(ground_mins)::BIGINT AS actual_mins,
       actual_mins - planned_mins AS variance_mins
FROM turnarounds turn LEFT JOIN airlines ON iata_code = turn.airline_code
GROUP BY 1, 2, 3
