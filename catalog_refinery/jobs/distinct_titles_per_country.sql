SELECT country, CAST(count(DISTINCT show_id) AS DOUBLE) AS approx_titles
FROM (SELECT unnest(country) AS country, show_id FROM {{silver_base_record_rows}} s) e GROUP BY country
