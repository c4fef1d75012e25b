SELECT cast_name, list(show_id ORDER BY release_year ASC NULLS FIRST, show_id ASC) AS show_ids, count(*) AS titles
FROM (SELECT DISTINCT unnest("cast") AS cast_name, show_id, release_year FROM {{current_titles}} c) e
GROUP BY cast_name
