SELECT airline_code, grain, period::INT AS period, count(*) AS legs
FROM (
    SELECT airline_code, unnest(['month', 'quarter', 'year']) AS grain,
           unnest([month(flight_date), quarter(flight_date), 2015]) AS period
    FROM calendar_legs WHERE NOT cancelled AND tail_number IS NOT NULL
)
GROUP BY ALL
