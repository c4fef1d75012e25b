SELECT country, count(*) AS titles, count(*) FILTER (WHERE type = 'Movie') AS movies,
       count(*) FILTER (WHERE type = 'TV Show') AS shows
FROM (SELECT unnest(list_distinct(country)) AS country, type FROM {{current_titles}} c) e
GROUP BY country
