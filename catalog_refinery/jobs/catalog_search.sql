-- BM25 over titles, descriptions and synopses for five searches.
WITH d AS (
  SELECT c.show_id, c.title,
         regexp_extract_all(lower(concat_ws(' ', c.title, c.description, s.synopsis)), '[\p{L}\p{Nd}]+') AS w
  FROM {{current_titles}} c LEFT JOIN title_synopses s ON s.show_id = c.show_id
), size AS (
  SELECT count(*) AS docs, avg(len(w)) AS mean FROM d
), f AS (
  SELECT show_id, word, count(*) AS times FROM (SELECT show_id, unnest(w) AS word FROM d) u GROUP BY ALL
), n AS (
  SELECT word, count(*) AS n FROM f GROUP BY word
), q AS (
  SELECT DISTINCT search, unnest(string_split(lower(search), ' ')) AS word
  FROM (VALUES ('haunted hotel'), ('cold case in a border town'), ('friendly dragons'), ('Detective'), ('court papers')) t(search)
), scored AS (
  SELECT q.search, d.show_id, any_value(d.title) AS title,
         round(sum(ln(1 + (docs - n.n + 0.5) / (n.n + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * len(w) / mean))), 6) AS score
  FROM q JOIN f ON f.word = q.word JOIN n ON n.word = q.word JOIN d ON d.show_id = f.show_id CROSS JOIN size
  GROUP BY q.search, d.show_id
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, show_id) AS position, show_id, title, score
FROM scored
QUALIFY position <= 10
