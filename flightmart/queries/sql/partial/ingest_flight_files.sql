SELECT * FROM ingested_flights
