SELECT num_seasons, count(*) AS titles FROM {{current_titles}} c WHERE num_seasons IS NOT NULL GROUP BY 1
