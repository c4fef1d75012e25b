SELECT category, CAST(count(DISTINCT cast_name) AS DOUBLE) AS approx_cast_names
FROM (SELECT unnest(list_distinct(listed_in)) AS category, "cast" FROM {{current_titles}} c) a
LEFT JOIN LATERAL (SELECT unnest(a."cast") AS cast_name) u ON true
GROUP BY category
