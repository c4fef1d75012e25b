SELECT category, count(*) AS titles, avg(duration) AS mean_minutes, median(CAST(duration AS DOUBLE)) AS median_minutes
FROM (SELECT unnest(list_distinct(listed_in)) AS category, duration FROM {{current_titles}} c WHERE duration IS NOT NULL) e
GROUP BY category
