WITH c AS (SELECT DISTINCT show_id, unnest(listed_in) AS category FROM {{current_titles}} t)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS titles
FROM c a JOIN c b ON a.show_id = b.show_id AND a.category < b.category
GROUP BY 1, 2
