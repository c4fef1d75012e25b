-- The current catalogue as known at 2023-01-01 00:00:00 UTC.
WITH v AS (
  SELECT s.*, d.exported_at
  FROM {{silver_base_record_rows}} s JOIN drop_files d ON d.file_name = s.file_name
  WHERE s.show_id IS NOT NULL AND d.exported_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, file_name DESC, record_no DESC) AS pos
    FROM v) t
  WHERE pos = 1
), nv AS (
  SELECT show_id, count(*) AS versions FROM (SELECT DISTINCT show_id, file_name, record_no FROM v) t GROUP BY show_id
), rm AS (
  SELECT show_id, max(removed_at) AS last_removed FROM title_removals
  WHERE removed_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00' GROUP BY show_id
)
SELECT l.show_id, l.type, l.title, l.director, l."cast", l.country, l.date_added, l.release_year, l.rating,
       l.duration, l.num_seasons, l.listed_in, l.description, l.exported_at AS last_exported_at,
       CAST(nv.versions AS BIGINT) AS versions
FROM latest l JOIN nv ON nv.show_id = l.show_id LEFT JOIN rm ON rm.show_id = l.show_id
WHERE rm.last_removed IS NULL OR rm.last_removed <= l.exported_at
