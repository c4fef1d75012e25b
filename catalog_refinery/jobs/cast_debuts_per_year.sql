SELECT release_year, count(*) AS debuts FROM (
  SELECT cast_name, min(release_year) AS release_year
  FROM (SELECT unnest("cast") AS cast_name, release_year FROM {{current_titles}} c) e
  WHERE release_year IS NOT NULL GROUP BY cast_name
) f GROUP BY release_year
