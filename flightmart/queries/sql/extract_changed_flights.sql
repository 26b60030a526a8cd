SELECT flight_id, flight_date, bk_flight_dated, tail_number, left(origin_airport, 3) AS origin_code,
       left(destination_airport, 3) AS destination_code, updated_date, max(updated_date) OVER () AS next_mark
FROM dated_legs
WHERE updated_date > TIMESTAMP '2015-10-01'
