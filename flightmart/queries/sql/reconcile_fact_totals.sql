SELECT coalesce(daily.date_key, -1) AS date_key, count(*) AS source_legs, count(fact.flight_id) AS fact_legs,
       count(*) - count(fact.flight_id) AS rejected_legs,
       count(*) FILTER (daily.aircraft_key > 0) AS snapshot_known_legs,
       count(*) FILTER (daily.aircraft_key = -1) AS snapshot_unknown_legs,
       sum(coalesce(daily.air_time, 0) - coalesce(fact.air_time, 0))::BIGINT AS air_time_gap
FROM flights leg
LEFT JOIN fact_legs fact ON fact.flight_id = leg.flight_id
LEFT JOIN snapshot_legs daily ON daily.flight_id = leg.flight_id
GROUP BY 1
