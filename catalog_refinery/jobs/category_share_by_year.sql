WITH t AS (SELECT * FROM {{current_titles}} c WHERE release_year IS NOT NULL AND len(listed_in) > 0),
tot AS (SELECT release_year, count(*) AS n FROM t GROUP BY 1),
per AS (
  SELECT release_year, category, count(DISTINCT show_id) AS titles
  FROM (SELECT show_id, release_year, unnest(listed_in) AS category FROM t) e GROUP BY 1, 2
)
SELECT per.release_year, per.category, per.titles, per.titles / tot.n AS share
FROM per JOIN tot ON tot.release_year = per.release_year
