SELECT CAST(date_trunc('month', date_added) AS DATE) AS added_month,
       CASE lower(trim(type, E' \t\n\r\f\v')) WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' ELSE 'other' END
         AS type_group,
       count(*) AS titles
FROM {{current_titles}} c WHERE date_added IS NOT NULL
GROUP BY 1, 2
