WITH r AS (SELECT DISTINCT file_name, record_no, show_id, type, release_year, date_added, duration, rating FROM title_records),
c AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(date_added, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
         THEN CAST(try_strptime(date_added, '%B %d, %Y') AS DATE) END AS d,
    CASE WHEN regexp_matches(duration, '[0-9] min$')
         THEN TRY_CAST(regexp_extract(regexp_replace(duration, ' min$', ''), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) END AS m,
    CASE WHEN regexp_matches(duration, '[0-9] [Ss]easons*$')
         THEN TRY_CAST(regexp_extract(regexp_replace(duration, ' [Ss]easons*$', ''), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) END AS s,
    EXISTS (SELECT 1 FROM rating_codes rc WHERE rc.rating = r.rating) AS known
  FROM r
)
SELECT file_name, record_no, show_id, 'missing_show_id' AS problem, CAST(NULL AS VARCHAR) AS value FROM c WHERE show_id IS NULL
UNION ALL SELECT file_name, record_no, show_id, 'bad_type', type FROM c WHERE type IS NOT NULL AND type NOT IN ('Movie', 'TV Show')
UNION ALL SELECT file_name, record_no, show_id, 'bad_release_year', release_year FROM c
  WHERE release_year IS NOT NULL AND NOT (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL)
UNION ALL SELECT file_name, record_no, show_id, 'bad_date', date_added FROM c WHERE date_added IS NOT NULL AND d IS NULL
UNION ALL SELECT file_name, record_no, show_id, 'bad_duration', duration FROM c WHERE duration IS NOT NULL AND m IS NULL AND s IS NULL
UNION ALL SELECT file_name, record_no, show_id, 'unknown_rating', rating FROM c WHERE rating IS NOT NULL AND NOT known
