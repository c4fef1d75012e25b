WITH d AS (SELECT DISTINCT show_id, unnest(director) AS director FROM {{current_titles}} t),
     c AS (SELECT DISTINCT show_id, unnest("cast") AS cast_name FROM {{current_titles}} t)
SELECT director, cast_name, count(*) AS shared_titles
FROM d JOIN c ON c.show_id = d.show_id
GROUP BY 1, 2 HAVING count(*) >= 2
