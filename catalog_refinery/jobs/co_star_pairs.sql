WITH c AS (SELECT DISTINCT show_id, unnest("cast") AS n FROM {{current_titles}} t)
SELECT a.n AS name_a, b.n AS name_b, count(*) AS shared_titles
FROM c a JOIN c b ON a.show_id = b.show_id AND a.n < b.n
GROUP BY 1, 2 HAVING count(*) >= 2
