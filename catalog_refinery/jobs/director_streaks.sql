WITH years AS (
  SELECT DISTINCT director, release_year
  FROM (SELECT unnest(director) AS director, release_year FROM {{silver_base_record_rows}} s) c
  WHERE release_year IS NOT NULL
)
SELECT DISTINCT a.director
FROM years a
JOIN years b ON b.director = a.director AND b.release_year = a.release_year + 1
JOIN years c ON c.director = a.director AND c.release_year = a.release_year + 2
