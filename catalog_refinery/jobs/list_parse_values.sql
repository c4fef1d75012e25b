SELECT list_text, list_filter(list_transform(string_split(list_text, ','), lambda s: trim(s, ' ')), lambda s: s <> '') AS items
FROM (
  SELECT DISTINCT unnest([director, "cast", country, listed_in]) AS list_text FROM title_records
  WHERE release_year IS NULL OR (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL)
) t WHERE list_text IS NOT NULL
