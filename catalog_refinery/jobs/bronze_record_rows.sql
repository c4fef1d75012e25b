-- Clean loaded records typed as bronze, keeping their load identifiers.
SELECT
  show_id,
  type,
  title,
  list_filter(list_transform(string_split(director, ','), lambda s: trim(s, ' ')), lambda s: s <> '') AS director,
  list_filter(list_transform(string_split("cast", ','), lambda s: trim(s, ' ')), lambda s: s <> '') AS "cast",
  list_filter(list_transform(string_split(country, ','), lambda s: trim(s, ' ')), lambda s: s <> '') AS country,
  CASE WHEN regexp_full_match(date_added, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
       THEN CAST(try_strptime(date_added, '%B %d, %Y') AS DATE) END AS date_added,
  TRY_CAST(release_year AS INTEGER) AS release_year,
  rating,
  duration,
  list_filter(list_transform(string_split(listed_in, ','), lambda s: trim(s, ' ')), lambda s: s <> '') AS listed_in,
  description,
  file_name,
  record_no,
  received_at
FROM title_records
WHERE release_year IS NULL
   OR (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL)
