WITH credits AS (
  SELECT DISTINCT unnest("cast") AS cast_name, show_id, title, release_year FROM {{current_titles}}
)
SELECT * FROM credits
WHERE show_id <> 's100000000002' AND cast_name IN (SELECT cast_name FROM credits WHERE show_id = 's100000000002')
