SELECT link, child, count(DISTINCT parent) AS parents, min(parent) AS first_parent, max(parent) AS last_parent,
       count(*) AS member_rows
FROM (
    SELECT 'city_state' AS link, city AS child, state AS parent FROM airports
    UNION ALL SELECT 'engine_manufacturer', engine_type, manufacturer FROM aircraft_versions
    UNION ALL SELECT 'tail_engine', tail_number, engine_type FROM aircraft_versions
)
GROUP BY 1, 2
HAVING parents > 1
