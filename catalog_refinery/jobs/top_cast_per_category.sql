WITH p AS (
  SELECT category, cast_name, count(DISTINCT show_id) AS titles
  FROM (SELECT show_id, unnest(listed_in) AS category, "cast" FROM {{current_titles}} c) a, unnest(a."cast") AS u(cast_name)
  GROUP BY 1, 2
)
SELECT category, cast_name, titles, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY titles DESC) AS rank FROM p
) r WHERE rank <= 10
