SELECT aircraft_id, tail_number, if(busy_rank IS NULL, engine_type, 'Turbo-fan') AS engine_type,
       if(busy_rank IS NULL, updated_date, TIMESTAMP '2026-02-01 08:00:00') AS updated_date, busy_rank, legs
FROM aircraft
LEFT JOIN (
    SELECT tail_number, count(*) AS legs, (row_number() OVER (ORDER BY count(*) DESC, tail_number))::INT AS busy_rank
    FROM flights WHERE tail_number IS NOT NULL GROUP BY tail_number
    QUALIFY busy_rank <= 5
) USING (tail_number)
