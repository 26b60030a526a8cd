SELECT * FROM ingested_airports
