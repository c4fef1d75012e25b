WITH delivered AS (
  SELECT CAST(date_trunc('month', d.exported_at) AS DATE) AS m, r.show_id, r."cast"
  FROM {{bronze_record_rows}} r JOIN drop_files d ON d.file_name = r.file_name
), periods AS (
  SELECT a.m AS first_day, CAST(last_day(b.m) AS DATE) AS last_day
  FROM (SELECT DISTINCT m FROM delivered) a JOIN (SELECT DISTINCT m FROM delivered) b ON a.m <= b.m
), names AS (
  SELECT m, unnest("cast") AS name FROM delivered
)
SELECT first_day, last_day,
  (SELECT count(DISTINCT show_id) FROM delivered WHERE m BETWEEN first_day AND last_day) AS titles,
  (SELECT count(DISTINCT name) FROM names WHERE m BETWEEN first_day AND last_day) AS names
FROM periods
