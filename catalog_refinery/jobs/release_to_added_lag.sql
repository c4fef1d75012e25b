SELECT type_group, count(*) AS titles, avg(lag) AS mean_lag, CAST(min(lag) AS INTEGER) AS min_lag,
       CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag < 0) AS pre_release
FROM (
  SELECT CASE lower(trim(type, E' \t\n\r\f\v')) WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' ELSE 'other' END
           AS type_group,
         year(date_added) - release_year AS lag
  FROM {{current_titles}} c WHERE date_added IS NOT NULL AND release_year IS NOT NULL
) t GROUP BY type_group
