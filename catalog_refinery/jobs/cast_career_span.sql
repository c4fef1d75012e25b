WITH y AS (
  SELECT DISTINCT cast_name, release_year
  FROM (SELECT unnest("cast") AS cast_name, release_year FROM {{current_titles}} c) e WHERE release_year IS NOT NULL
)
SELECT cast_name, CAST(min(release_year) AS INTEGER) AS first_year, CAST(max(release_year) AS INTEGER) AS last_year,
       CAST(count(*) AS INTEGER) AS active_years, CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap
FROM (SELECT *, release_year - lag(release_year) OVER (PARTITION BY cast_name ORDER BY release_year) AS gap FROM y) g
GROUP BY cast_name
