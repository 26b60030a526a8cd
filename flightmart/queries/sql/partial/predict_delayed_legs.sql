SELECT flight_id, arrival_delay >= 15 AS is_delayed
FROM calendar_legs
WHERE NOT cancelled AND arrival_delay IS NOT NULL AND flight_month >= 10
