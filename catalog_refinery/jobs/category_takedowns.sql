-- Latest version of every title (before takedowns), flagged when a later takedown notice exists.
WITH v AS (
  SELECT s.*, d.exported_at
  FROM {{silver_base_record_rows}} s JOIN drop_files d ON d.file_name = s.file_name
  WHERE s.show_id IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, file_name DESC, record_no DESC) AS pos
    FROM v) t
  WHERE pos = 1
), rm AS (
  SELECT show_id, max(removed_at) AS last_removed FROM title_removals GROUP BY show_id
), flagged AS (
  SELECT unnest(list_distinct(l.listed_in)) AS category,
         coalesce(rm.last_removed > l.exported_at, false) AS removed
  FROM latest l LEFT JOIN rm ON rm.show_id = l.show_id
)
SELECT category, count(*) AS titles, count(*) FILTER (WHERE removed) AS removed,
       count(*) FILTER (WHERE removed) / count(*) AS removed_share
FROM flagged GROUP BY category
