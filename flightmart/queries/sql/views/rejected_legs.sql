-- The legs that fail a lookup, with the first that they fail.
SELECT flight_id, failures[1].reason AS reason, failures[1].value AS failed_value, len(failures)::INT AS failed_tests
FROM (
    SELECT flight_id, [test FOR test IN tests IF test.passed IS NOT true] AS failures
    FROM (
        SELECT flight_id, [
            {reason: 'date', value: concat_ws('-', flight_year, flight_month, flight_day),
             passed: year(flight_date) = 2015},
            {reason: 'origin', value: origin_airport,
             passed: left(origin_airport, 3) IN (SELECT iata_code FROM airports)},
            {reason: 'destination', value: destination_airport,
             passed: left(destination_airport, 3) IN (SELECT iata_code FROM airports)},
            {reason: 'airline', value: airline_code, passed: airline_code IN (SELECT iata_code FROM airlines)},
            {reason: 'aircraft', value: tail_number, passed: tail_number IN (SELECT tail_number FROM aircraft_versions)}
        ] AS tests
        FROM dated_legs
    )
)
WHERE len(failures) > 0
