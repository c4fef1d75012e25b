WITH kept AS (
  SELECT r.*, row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, file_name DESC, record_no DESC) AS place
  FROM title_records r JOIN drop_files USING (file_name)
  WHERE show_id IS NOT NULL AND (release_year IS NULL OR (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INT) IS NOT NULL))
)
SELECT show_id, nullif("type", '') AS "type", nullif(title, '') AS title, nullif(director, '') AS director, nullif("cast", '') AS "cast",
  nullif(country, '') AS country, nullif(date_added, '') AS date_added, release_year, nullif(rating, '') AS rating,
  nullif(duration, '') AS duration, nullif(listed_in, '') AS listed_in, nullif(description, '') AS description
FROM kept
WHERE place = 1 AND show_id IN (SELECT show_id FROM {{current_titles}})
