SELECT show_id, title, CAST(len(list_filter(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+'), lambda w: w = 'curse')) AS INTEGER) AS hits
FROM {{current_titles}} c
WHERE description IS NOT NULL
  AND len(list_filter(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+'), lambda w: w = 'curse')) > 0
