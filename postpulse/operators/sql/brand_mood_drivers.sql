WITH {kept},
terms AS (SELECT DISTINCT lower(trim(term)) AS term FROM watch_terms WHERE trim(term) <> ''),
words AS (
  SELECT post_id, word FROM (
    SELECT post_id, lower(regexp_replace(t, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')) AS word
    FROM (SELECT post_id, unnest(regexp_split_to_array(coalesce(clean_content, ''),
      '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS t FROM kept)
    UNION
    SELECT post_id, lower(t) FROM (SELECT post_id, unnest(tags) AS t FROM kept))
  WHERE word <> ''),
scores AS (
  SELECT term, event_date, post_id, sentiment_score AS s
  FROM kept JOIN words USING (post_id) JOIN terms ON term = word WHERE sentiment_score IS NOT NULL),
days AS (SELECT term, event_date, count(*) AS n, sum(s) AS total FROM scores GROUP BY ALL),
counts AS (
  SELECT term, event_date, word, count(*) AS posts, sum(s) AS score
  FROM scores JOIN words USING (post_id) GROUP BY ALL),
effects AS (
  SELECT term, event_date, word, posts, round(total / n - (total - score) / (n - posts), 9) AS effect
  FROM counts JOIN days USING (term, event_date) WHERE posts < n),
ranked AS (
  SELECT *, CASE WHEN effect > 0 THEN 'up' ELSE 'down' END AS direction,
         row_number() OVER (PARTITION BY term, event_date, effect > 0 ORDER BY abs(effect) DESC, word) AS rank
  FROM effects WHERE effect <> 0)
SELECT term, event_date, direction, rank, word, posts, effect FROM ranked WHERE rank <= 5
