-- One full load of the standing rows:
-- flights := SELECT * FROM standing_flights
SELECT * FROM daily_fact
