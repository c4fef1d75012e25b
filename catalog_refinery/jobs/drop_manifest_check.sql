WITH rec AS (
  SELECT file_name, count(DISTINCT record_no) AS n FROM title_records GROUP BY file_name
)
SELECT coalesce(d.file_name, r.file_name) AS file_name,
       CAST(coalesce(r.n, 0) AS BIGINT) AS received_records,
       d.declared_records,
       CASE WHEN d.file_name IS NULL THEN 'unlisted'
            WHEN coalesce(r.n, 0) = 0 THEN 'missing'
            WHEN d.declared_records IS NULL THEN 'undeclared'
            WHEN d.declared_records <> coalesce(r.n, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM drop_files d FULL OUTER JOIN rec r ON r.file_name = d.file_name
