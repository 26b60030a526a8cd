SELECT 2015 AS year
