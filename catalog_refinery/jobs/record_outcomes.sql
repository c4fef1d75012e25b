-- Each record's checks in turn; the title's versions are numbered to find what came next.
WITH r AS (
  SELECT DISTINCT file_name, record_no, show_id, release_year FROM title_records
), v AS (
  SELECT s.show_id, s.file_name, s.record_no, d.exported_at
  FROM (SELECT DISTINCT show_id, file_name, record_no FROM {{silver_base_record_rows}} b WHERE show_id IS NOT NULL) s
  JOIN drop_files d ON d.file_name = s.file_name
), n AS (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY exported_at, file_name, record_no) AS i FROM v
)
SELECT r.file_name, r.record_no, r.show_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM {{silver_base_record_rows}} b WHERE b.file_name = r.file_name AND b.record_no = r.record_no)
              THEN 'malformed'
            WHEN r.show_id IS NULL THEN 'no_show_id'
            WHEN r.file_name NOT IN (SELECT file_name FROM drop_files) THEN 'unlisted_file'
            WHEN later.i IS NOT NULL THEN 'superseded'
            WHEN EXISTS (SELECT 1 FROM title_removals t WHERE t.show_id = r.show_id AND t.removed_at > own.exported_at) THEN 'taken_down'
            ELSE 'current' END AS outcome,
       later.file_name AS next_file, later.record_no AS next_record
FROM r
LEFT JOIN n own ON own.file_name = r.file_name AND own.record_no = r.record_no
LEFT JOIN n later ON later.show_id = own.show_id AND later.i = own.i + 1
