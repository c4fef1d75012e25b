WITH c AS (
  SELECT DISTINCT show_id, release_year, unnest(listed_in) AS category
  FROM {{current_titles}} t WHERE release_year IS NOT NULL
), y AS (SELECT category, release_year, count(*) AS titles FROM c GROUP BY 1, 2)
SELECT y.category, y.release_year, y.titles,
       (SELECT count(DISTINCT c.show_id) FROM c
        WHERE c.category = y.category AND c.release_year BETWEEN y.release_year - 2 AND y.release_year) AS titles_3y
FROM y
