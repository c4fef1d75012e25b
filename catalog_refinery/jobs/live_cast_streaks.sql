-- A run begins at a year without the one before it and ends at the next year without the one after it.
WITH years AS (
  SELECT DISTINCT cast_name, release_year
  FROM (SELECT unnest("cast") AS cast_name, release_year FROM {{silver_base_record_rows}} s) c
  WHERE release_year IS NOT NULL
), ends AS (
  SELECT * FROM years y
  WHERE NOT EXISTS (SELECT 1 FROM years n WHERE n.cast_name = y.cast_name AND n.release_year = y.release_year + 1)
)
SELECT y.cast_name, y.release_year AS first_year, min(e.release_year) AS last_year
FROM years y JOIN ends e ON e.cast_name = y.cast_name AND e.release_year >= y.release_year
WHERE NOT EXISTS (SELECT 1 FROM years p WHERE p.cast_name = y.cast_name AND p.release_year = y.release_year - 1)
GROUP BY y.cast_name, y.release_year
HAVING min(e.release_year) >= y.release_year + 2
