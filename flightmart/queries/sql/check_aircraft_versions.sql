WITH tails AS (
    SELECT *, count(*) FILTER (is_active) OVER (PARTITION BY tail_number) AS active_rows FROM aircraft_versions
), periods AS (
    SELECT *, max(valid_to) OVER (PARTITION BY tail_number ORDER BY valid_from, aircraft_key
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM aircraft_versions WHERE valid_from <= valid_to
)
SELECT tail_number, problem, count(*) AS affected_rows
FROM (
    SELECT tail_number, 'no_active' AS problem FROM tails WHERE active_rows = 0
    UNION ALL SELECT tail_number, 'many_active' FROM tails WHERE active_rows > 1 AND is_active
    UNION ALL SELECT tail_number, 'active_closed' FROM tails WHERE is_active AND valid_to <> DATE '9999-12-31'
    UNION ALL SELECT tail_number, 'reversed' FROM tails WHERE valid_from > valid_to
    UNION ALL SELECT tail_number, 'overlap' FROM periods WHERE valid_from <= covered_to
    UNION ALL SELECT tail_number, 'gap' FROM periods WHERE valid_from - covered_to > 1
)
GROUP BY ALL
