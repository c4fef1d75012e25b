SELECT word, count(*) AS occurrences, count(DISTINCT show_id) AS titles
FROM (SELECT show_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS word FROM {{current_titles}} c) e
GROUP BY word
