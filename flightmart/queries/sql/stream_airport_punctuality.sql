SELECT origin_airport, flight_date + to_hours(scheduled_departure // 100 - hours_back) AS span_start, count(*) AS legs,
       count(*) FILTER (arrival_delay >= 15) AS delayed_legs, count(*) FILTER (cancelled) AS cancelled_legs,
       max(departure_delay)::INT AS worst_departure_delay
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM dated_legs)
WHERE flight_date IS NOT NULL AND scheduled_departure <= 2400 AND scheduled_departure % 100 < 60
GROUP BY 1, 2
