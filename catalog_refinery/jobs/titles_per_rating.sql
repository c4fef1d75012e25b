SELECT c.rating, c.titles, rc.rating IS NOT NULL AS known, rc.audience, rc.min_age
FROM (SELECT rating, count(*) AS titles FROM {{current_titles}} t GROUP BY rating) c
LEFT JOIN rating_codes rc ON rc.rating = c.rating
