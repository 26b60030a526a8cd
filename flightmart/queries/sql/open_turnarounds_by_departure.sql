SELECT coalesce(strftime(departure_ts, '%Y%m%d')::INT, -1) AS departure_date_key,
       coalesce(['Night', 'Morning', 'Afternoon', 'Evening'][hour(departure_ts) // 6 + 1], 'Unknown')
           AS departure_period,
       count(*) AS turnarounds, sum(actual_mins)::BIGINT AS actual_mins
FROM ground_stops
GROUP BY 1, 2
