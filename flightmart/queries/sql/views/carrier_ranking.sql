-- Each tail's carriers, the one with the most legs first.
SELECT tail_number, airline_code, count(*) AS legs,
       row_number() OVER (PARTITION BY tail_number ORDER BY count(*) DESC, airline_code) AS place
FROM flights
GROUP BY 1, 2
