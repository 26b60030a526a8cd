SELECT column_name, data_type, count(DISTINCT value) + (count(is_cell) > count(value))::INT AS distinct_values,
       count(is_cell) - count(value) AS missing_count,
       (floor(10000 * missing_count / nullif(count(is_cell), 0) + 0.5) / 100)::DECIMAL(5, 2) AS missing_pct
FROM flight_cells
WHERE column_name NOT IN ('flight_id', 'created_date', 'updated_date')
GROUP BY 1, 2
