-- Between two export times of a title the first notice, if any, closes the period; the next export opens another.
WITH v AS (
  SELECT DISTINCT s.show_id, s.file_name, s.record_no, d.exported_at
  FROM {{silver_base_record_rows}} s JOIN drop_files d ON d.file_name = s.file_name
  WHERE s.show_id IS NOT NULL
), e AS (
  SELECT show_id, exported_at, count(*) AS n,
         lead(exported_at) OVER (PARTITION BY show_id ORDER BY exported_at) AS next_export
  FROM v GROUP BY show_id, exported_at
), closed AS (
  SELECT e.show_id, e.exported_at, any_value(e.n) AS n, min(t.removed_at) AS off_at, arg_min(t.reason, t.removed_at) AS reason
  FROM e LEFT JOIN title_removals t
    ON t.show_id = e.show_id AND t.removed_at > e.exported_at AND (e.next_export IS NULL OR t.removed_at < e.next_export)
  GROUP BY e.show_id, e.exported_at
), numbered AS (
  SELECT *, count(off_at) OVER (PARTITION BY show_id ORDER BY exported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS period
  FROM closed
)
SELECT show_id, min(exported_at) AS listed_from, max(off_at) AS listed_until, max(reason) AS reason, CAST(sum(n) AS BIGINT) AS versions
FROM numbered GROUP BY show_id, period
