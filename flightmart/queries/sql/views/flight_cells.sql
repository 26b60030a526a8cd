-- Every value of the flight table as text, with its column's name and type.
-- An empty table gives one bare row per column.
SELECT column_name, lower(replace(replace(column_type, 'INTEGER', 'INT'), 'VARCHAR', 'STRING')) AS data_type,
       if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value) AS value, is_cell
FROM (DESCRIBE flights)
LEFT JOIN (
    SELECT *, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
) USING (column_name)
