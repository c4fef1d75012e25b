-- Versions whose raw content differs from the previous version, with validity intervals.
WITH v AS (
  SELECT DISTINCT r.show_id, r.file_name, r.record_no, d.exported_at,
         r.type, r.title, r.director, r."cast", r.country, r.date_added, r.release_year, r.rating, r.duration,
         r.listed_in, r.description
  FROM title_records r JOIN drop_files d ON d.file_name = r.file_name
  WHERE r.show_id IS NOT NULL
    AND (r.release_year IS NULL OR (regexp_full_match(r.release_year, '[+-]?[0-9]+')
                                    AND TRY_CAST(r.release_year AS INTEGER) IS NOT NULL))
), w AS (
  SELECT *, lag(struct_pack(type, title, director, "cast", country, date_added, release_year, rating, duration,
                            listed_in, description))
              OVER (PARTITION BY show_id ORDER BY exported_at, file_name, record_no) AS prev
  FROM v
), kept AS (
  SELECT * FROM w
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM struct_pack(type, title, director, "cast", country, date_added, release_year, rating,
                                          duration, listed_in, description)
)
SELECT show_id, file_name, record_no, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY show_id ORDER BY exported_at, file_name, record_no) AS valid_to,
       lead(exported_at) OVER (PARTITION BY show_id ORDER BY exported_at, file_name, record_no) IS NULL AS is_current
FROM kept
