WITH n AS (
  SELECT show_id, removed_at, max(reason) AS reason, count(*) AS copies FROM title_removals GROUP BY show_id, removed_at
), known AS (
  SELECT DISTINCT show_id FROM title_records WHERE show_id IS NOT NULL
), last_export AS (
  SELECT r.show_id, max(d.exported_at) AS last_export
  FROM title_records r JOIN drop_files d ON d.file_name = r.file_name
  WHERE r.show_id IS NOT NULL
    AND (r.release_year IS NULL OR (regexp_full_match(r.release_year, '[+-]?[0-9]+')
                                    AND TRY_CAST(r.release_year AS INTEGER) IS NOT NULL))
  GROUP BY r.show_id
)
SELECT n.show_id, n.removed_at, n.reason, CAST(n.copies AS BIGINT) AS copies,
       CASE WHEN k.show_id IS NULL THEN 'unknown_title'
            WHEN e.last_export > n.removed_at THEN 'relisted'
            ELSE 'removed' END AS status
FROM n LEFT JOIN known k ON k.show_id = n.show_id LEFT JOIN last_export e ON e.show_id = n.show_id
