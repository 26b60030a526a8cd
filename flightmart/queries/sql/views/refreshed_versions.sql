-- The versions after a dated merge, keyed so that old ones keep their order and added ones come after them.
SELECT row_number() OVER (ORDER BY prior_key, tail_number) AS aircraft_key, * FROM dated_aircraft_versions
