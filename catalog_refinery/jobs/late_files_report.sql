SELECT f.file_name, f.exported_at, f.delivered_at, count(*) AS overtaken_by,
       (epoch_us(f.delivered_at) - epoch_us(f.exported_at)) / 3600000000.0 AS delay_hours
FROM drop_files f JOIN drop_files g
  ON g.exported_at > f.exported_at AND g.delivered_at < f.delivered_at
WHERE f.delivered_at IS NOT NULL AND g.delivered_at IS NOT NULL
GROUP BY f.file_name, f.exported_at, f.delivered_at
