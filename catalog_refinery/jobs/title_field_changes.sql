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
  WHERE prev IS NOT NULL
    AND prev IS DISTINCT FROM struct_pack(type, title, director, "cast", country, date_added, release_year, rating,
                                          duration, listed_in, description)
), fields AS (
  SELECT show_id, file_name, record_no, exported_at, unnest([
    struct_pack(field := 'type', o := prev.type, n := type),
    struct_pack(field := 'title', o := prev.title, n := title),
    struct_pack(field := 'director', o := prev.director, n := director),
    struct_pack(field := 'cast', o := prev."cast", n := "cast"),
    struct_pack(field := 'country', o := prev.country, n := country),
    struct_pack(field := 'date_added', o := prev.date_added, n := date_added),
    struct_pack(field := 'release_year', o := prev.release_year, n := release_year),
    struct_pack(field := 'rating', o := prev.rating, n := rating),
    struct_pack(field := 'duration', o := prev.duration, n := duration),
    struct_pack(field := 'listed_in', o := prev.listed_in, n := listed_in),
    struct_pack(field := 'description', o := prev.description, n := description)
  ]) AS f
  FROM kept
)
SELECT show_id, file_name, record_no, f.field AS field, exported_at AS changed_at, f.o AS old_value, f.n AS new_value
FROM fields WHERE f.o IS DISTINCT FROM f.n
