SELECT * FROM knock_on_delays
