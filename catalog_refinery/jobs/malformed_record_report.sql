SELECT file_name, record_no, show_id, release_year AS release_year_text
FROM title_records
WHERE release_year IS NOT NULL
  AND NOT (regexp_full_match(release_year, '[+-]?[0-9]+') AND TRY_CAST(release_year AS INTEGER) IS NOT NULL)
