WITH t AS (
  SELECT DISTINCT date_added AS date_added_text FROM title_records
  WHERE date_added IS NOT NULL
    AND (release_year IS NULL OR (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL))
), tt AS (SELECT date_added_text, regexp_replace(date_added_text, '^\s+|\s+$', '', 'g') AS trimmed_text FROM t)
SELECT date_added_text,
       CASE WHEN regexp_full_match(date_added_text, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(date_added_text, '%B %d, %Y') AS DATE) END AS strict,
       CASE WHEN regexp_full_match(trimmed_text, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(trimmed_text, '%B %d, %Y') AS DATE) END AS trimmed
FROM tt
