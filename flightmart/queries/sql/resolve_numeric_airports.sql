SELECT * FROM numeric_airports
