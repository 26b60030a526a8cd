SELECT column_name, count(is_cell) - count(value) AS missing_count FROM flight_cells GROUP BY 1
