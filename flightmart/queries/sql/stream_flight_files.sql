SELECT file_name, outcome, count(*) AS line_count FROM flight_fields WHERE line_no > 1 GROUP BY ALL
