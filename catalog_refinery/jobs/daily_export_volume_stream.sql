SELECT CAST(timezone('UTC', d.exported_at) AS DATE) AS export_day, count(DISTINCT r.file_name) AS files,
       count(DISTINCT (r.file_name, r.record_no)) AS records,
       count(DISTINCT (r.file_name, r.record_no)) FILTER (
         WHERE r.release_year IS NOT NULL
           AND NOT (regexp_full_match(r.release_year, '[+-]?[0-9]+') AND TRY_CAST(r.release_year AS INTEGER) IS NOT NULL)
       ) AS malformed
FROM title_records r JOIN drop_files d ON d.file_name = r.file_name
GROUP BY 1
