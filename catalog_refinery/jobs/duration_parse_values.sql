SELECT DISTINCT duration AS duration_text,
  CAST(CASE WHEN regexp_matches(duration, '[0-9] min$')
            THEN TRY_CAST(regexp_extract(regexp_replace(duration, ' min$', ''), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) END AS SMALLINT) AS minutes,
  CAST(CASE WHEN regexp_matches(duration, '[0-9] [Ss]easons*$')
            THEN TRY_CAST(regexp_extract(regexp_replace(duration, ' [Ss]easons*$', ''), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) END AS SMALLINT) AS seasons
FROM title_records
WHERE duration IS NOT NULL
  AND (release_year IS NULL OR (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL))
