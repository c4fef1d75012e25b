WITH c AS (SELECT * FROM {{current_titles}} t)
SELECT (SELECT count(*) FROM c) AS titles,
       (SELECT count(DISTINCT x) FROM (SELECT unnest("cast") AS x FROM c) a) AS cast_names,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(director) AS x FROM c) a) AS directors,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(country) AS x FROM c) a) AS countries,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(listed_in) AS x FROM c) a) AS categories
