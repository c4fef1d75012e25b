SELECT country, category, titles, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY titles DESC, category ASC) AS position
  FROM (
    SELECT country, category, count(DISTINCT show_id) AS titles
    FROM (SELECT show_id, unnest(country) AS country, listed_in FROM {{current_titles}} c) a,
         unnest(a.listed_in) AS u(category)
    GROUP BY country, category
  ) cc
) r WHERE position <= 3
