SELECT * FROM daily_fact
