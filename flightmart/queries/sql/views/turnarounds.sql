-- The pairs of uncancelled legs that arrive and depart within the calendar.
SELECT *, date_diff('minute', arrival_ts, departure_ts) AS ground_mins
FROM leg_pairs
WHERE NOT any_cancelled AND year(arrival_ts) IN (FROM calendar_years) AND year(departure_ts) IN (FROM calendar_years)
