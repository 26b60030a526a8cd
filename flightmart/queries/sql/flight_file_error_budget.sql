SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND len(texts) < 31) AS short_lines,
       count(*) FILTER (line_no > 1 AND len(texts) > 31) AS long_lines,
       count(*) FILTER (line_no > 1 AND len(texts) = 31 AND try_cast(ints[1] AS SMALLINT) IS NULL) AS bad_year_lines,
       short_lines + long_lines <= 2000 AS within_budget
FROM flight_fields
GROUP BY 1
