-- Bronze rows with the duration text split into minutes and season counts, load identifiers kept.
SELECT
  show_id, type, title, director, "cast", country, date_added, release_year, rating,
  CAST(CASE WHEN regexp_matches(duration, '[0-9] min$')
            THEN TRY_CAST(regexp_extract(regexp_replace(duration, ' min$', ''),
                                         '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) END AS SMALLINT) AS duration,
  CAST(CASE WHEN regexp_matches(duration, '[0-9] [Ss]easons*$')
            THEN TRY_CAST(regexp_extract(regexp_replace(duration, ' [Ss]easons*$', ''),
                                         '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) END AS SMALLINT) AS num_seasons,
  listed_in, description, file_name, record_no, received_at
FROM {{bronze_record_rows}} b
