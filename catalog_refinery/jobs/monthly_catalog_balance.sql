-- The catalogue is looked up afresh at the first instant of every month.
WITH v AS (
  SELECT s.show_id, timezone('UTC', d.exported_at) AS out_at
  FROM {{silver_base_record_rows}} s JOIN drop_files d ON d.file_name = s.file_name
  WHERE s.show_id IS NOT NULL
), r AS (
  SELECT show_id, timezone('UTC', removed_at) AS off_at FROM title_removals
), months AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(out_at))::TIMESTAMP FROM v),
    (SELECT date_trunc('month', greatest((SELECT max(out_at) FROM v), (SELECT max(off_at) FROM r)))::TIMESTAMP) + INTERVAL 1 MONTH,
    INTERVAL 1 MONTH)) AS m
), outs AS (
  SELECT m, show_id, max(out_at) AS out_at FROM months JOIN v ON out_at < m GROUP BY m, show_id
), offs AS (
  SELECT m, show_id, max(off_at) AS off_at FROM months JOIN r ON off_at < m GROUP BY m, show_id
), live AS (
  SELECT outs.m, outs.show_id FROM outs LEFT JOIN offs ON offs.m = outs.m AND offs.show_id = outs.show_id
  WHERE off_at IS NULL OR off_at <= out_at
)
SELECT CAST(m AS DATE) AS month,
       (SELECT count(*) FROM live WHERE live.m = months.m) AS opening,
       (SELECT count(*) FROM live a WHERE a.m = months.m + INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM live b WHERE b.m = months.m AND b.show_id = a.show_id)) AS joined,
       (SELECT count(*) FROM live a WHERE a.m = months.m
          AND NOT EXISTS (SELECT 1 FROM live b WHERE b.m = months.m + INTERVAL 1 MONTH AND b.show_id = a.show_id)) AS departed,
       (SELECT count(*) FROM live WHERE live.m = months.m + INTERVAL 1 MONTH) AS closing
FROM months
WHERE m < (SELECT max(m) FROM months)
