SELECT category, count(DISTINCT show_id) AS titles
FROM (SELECT show_id, unnest(listed_in) AS category FROM {{current_titles}})
GROUP BY category
