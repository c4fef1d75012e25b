SELECT field, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE regexp_matches(value, '^[ \t\n\r]|[ \t\n\r]$')) AS padded,
       CAST(max(length(value)) AS INTEGER) AS max_chars
FROM (
  SELECT unnest([
    struct_pack(field := 'show_id', value := show_id), struct_pack(field := 'type', value := type),
    struct_pack(field := 'title', value := title), struct_pack(field := 'director', value := director),
    struct_pack(field := 'cast', value := "cast"), struct_pack(field := 'country', value := country),
    struct_pack(field := 'date_added', value := date_added), struct_pack(field := 'release_year', value := release_year),
    struct_pack(field := 'rating', value := rating), struct_pack(field := 'duration', value := duration),
    struct_pack(field := 'listed_in', value := listed_in), struct_pack(field := 'description', value := description)
  ], recursive := true)
  FROM title_records
) p GROUP BY field
