SELECT * FROM ingested_airlines
