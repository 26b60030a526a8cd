-- The rejects of a load with placeholders, and then a full load of the standing rows against all members:
-- aircraft_versions := SELECT * FROM settled_versions
-- airports := SELECT * FROM airports WHERE iata_code <> 'UNK'
-- airlines := SELECT * FROM airlines WHERE iata_code <> 'UN'
-- waiting := SELECT flight_id FROM rejected_legs
-- airports := SELECT * FROM merged_airports
-- airlines := SELECT * FROM merged_airlines
-- flights := SELECT * FROM standing_flights
SELECT flight_id, 'rejected' AS outcome, reason FROM rejected_legs
UNION ALL BY NAME
SELECT flight_id, if(flight_id IN (FROM waiting), 'recovered', 'loaded') AS outcome, date_key,
       loss AS estimated_loss_usd, origin_code, origin_state, dest_code, airline_name, tail_number, manufacturer
FROM fact_legs
