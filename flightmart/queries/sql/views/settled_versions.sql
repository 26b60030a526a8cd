-- The aircraft versions with a placeholder for every other tail that flies, and placeholders completed if possible.
SELECT aircraft_key, tail_number, plane.engine_type,
       if(plane.manufacturer = 'Mock Manufacturer' AND aircraft_id IS NOT NULL,
          coalesce(source.manufacturer, 'Unknown Manufacturer'), plane.manufacturer) AS manufacturer
FROM (
    FROM aircraft_versions
    UNION ALL BY NAME
    SELECT tail_number, 'Mock Manufacturer' AS manufacturer
    FROM (SELECT tail_number FROM flights UNION SELECT tail_number FROM flight_updates)
    ANTI JOIN aircraft_versions USING (tail_number)
    WHERE tail_number IS NOT NULL
) plane
LEFT JOIN aircraft source USING (tail_number)
