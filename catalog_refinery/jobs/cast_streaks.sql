-- Names whose distinct release years contain y, y+1 and y+2 (a three-way self join).
WITH years AS (
  SELECT DISTINCT cast_name, release_year
  FROM (SELECT unnest("cast") AS cast_name, release_year FROM {{silver_base_record_rows}} s) c
  WHERE release_year IS NOT NULL
)
SELECT DISTINCT a.cast_name
FROM years a
JOIN years b ON b.cast_name = a.cast_name AND b.release_year = a.release_year + 1
JOIN years c ON c.cast_name = a.cast_name AND c.release_year = a.release_year + 2
