SELECT release_year, type, count(*) AS titles FROM {{current_titles}} c GROUP BY release_year, type
