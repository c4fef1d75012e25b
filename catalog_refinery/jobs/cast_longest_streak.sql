WITH years AS (
  SELECT DISTINCT cast_name, release_year
  FROM (SELECT unnest("cast") AS cast_name, release_year FROM {{silver_base_record_rows}} s) c
  WHERE release_year IS NOT NULL
), islands AS (
  SELECT cast_name, min(release_year) AS start_year, count(*) AS len
  FROM (SELECT cast_name, release_year,
               release_year - row_number() OVER (PARTITION BY cast_name ORDER BY release_year) AS grp
        FROM years) t
  GROUP BY cast_name, grp
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cast_name ORDER BY len DESC, start_year) AS pos FROM islands
)
SELECT cast_name, CAST(len AS INTEGER) AS longest, CAST(start_year AS INTEGER) AS start_year,
       CAST(start_year + len - 1 AS INTEGER) AS end_year
FROM ranked WHERE pos = 1
