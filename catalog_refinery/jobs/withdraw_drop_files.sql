-- What each title shows with and without the files exported in the first half of 2022.
WITH v AS (
  SELECT s.show_id, s.file_name, s.record_no, d.exported_at,
         d.exported_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND d.exported_at < TIMESTAMPTZ '2022-07-01 00:00:00+00' AS faulty
  FROM {{silver_base_record_rows}} s JOIN drop_files d ON d.file_name = s.file_name
  WHERE s.show_id IS NOT NULL
), before AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, file_name DESC, record_no DESC) = 1
), after AS (
  SELECT * FROM v WHERE NOT faulty
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, file_name DESC, record_no DESC) = 1
)
SELECT b.show_id, b.file_name, b.record_no, a.file_name, a.record_no,
       CASE WHEN a.show_id IS NULL THEN 'dropped' ELSE 'restored' END
FROM before b
LEFT JOIN (
  SELECT * FROM after x
  WHERE NOT EXISTS (SELECT 1 FROM title_removals r WHERE r.show_id = x.show_id AND r.removed_at > x.exported_at)
) a ON a.show_id = b.show_id
WHERE b.faulty AND NOT EXISTS (SELECT 1 FROM title_removals r WHERE r.show_id = b.show_id AND r.removed_at > b.exported_at)
