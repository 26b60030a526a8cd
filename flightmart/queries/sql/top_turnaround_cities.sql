SELECT (row_number() OVER (ORDER BY variance_mins DESC, city, state))::INT AS city_rank, *
FROM (
    SELECT coalesce(city, 'Unknown City') AS city, coalesce(state, 'UN') AS state, count(*) AS turnarounds,
           sum(ground_mins - 45)::BIGINT AS variance_mins
    FROM turnarounds LEFT JOIN airports ON iata_code = airport_code
    GROUP BY 1, 2
)
QUALIFY city_rank <= 10
