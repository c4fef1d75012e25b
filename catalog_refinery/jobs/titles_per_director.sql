SELECT director, count(*) AS titles, CAST(min(release_year) AS INTEGER) AS first_year,
       CAST(max(release_year) AS INTEGER) AS last_year
FROM (SELECT unnest(list_distinct(director)) AS director, release_year FROM {{current_titles}} c) e
GROUP BY director
