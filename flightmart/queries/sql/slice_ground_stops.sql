SELECT coalesce(carrier.iata_code, 'UN') AS airline_code, coalesce(state, 'UN') AS state,
       coalesce(manufacturer, 'Unknown Manufacturer') AS manufacturer,
       if(year(arrival_ts) = 2015, quarter(arrival_ts), -1)::INT AS arrival_quarter,
       coalesce(['Night', 'Morning', 'Afternoon', 'Evening'][hour(departure_ts) // 6 + 1], 'Unknown')
           AS departure_period,
       count(*) AS stops, count(*) FILTER (departure_ts IS NULL) AS open_stops,
       count(*) FILTER (is_bottleneck) AS bottlenecks, 45 * count(*) AS planned_mins,
       sum(actual_mins)::BIGINT AS actual_mins, sum(variance_mins)::BIGINT AS variance_mins
FROM ground_stops stop
JOIN flights leg ON leg.flight_id = stop.inbound_flight_id
LEFT JOIN airlines carrier ON carrier.iata_code = leg.airline_code
LEFT JOIN airports port ON port.iata_code = stop.airport_code
LEFT JOIN (
    SELECT tail_number, max_by(manufacturer, aircraft_key) AS manufacturer FROM aircraft_versions WHERE is_active
    GROUP BY 1
) plane ON plane.tail_number = stop.tail_number
GROUP BY 1, 2, 3, 4, 5
