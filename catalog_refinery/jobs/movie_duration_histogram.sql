SELECT CAST(15 * floor(duration / 15) AS INTEGER) AS bucket_start, count(*) AS titles
FROM {{current_titles}} c WHERE duration IS NOT NULL GROUP BY 1
