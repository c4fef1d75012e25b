SELECT cast_name, count(*) AS credits, count(DISTINCT show_id) AS titles,
       CAST(min(release_year) AS INTEGER) AS first_year, CAST(max(release_year) AS INTEGER) AS last_year
FROM (SELECT unnest("cast") AS cast_name, show_id, release_year FROM {{current_titles}} c) e
GROUP BY cast_name
