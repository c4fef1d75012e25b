SELECT country, category, count(DISTINCT show_id) AS titles
FROM (SELECT show_id, unnest(country) AS country, listed_in FROM {{current_titles}} c) a,
     (SELECT 1) one, unnest(a.listed_in) AS u(category)
GROUP BY country, category
