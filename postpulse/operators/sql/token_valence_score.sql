WITH numbered AS (SELECT row_number() OVER () AS rid, post_id, event_date, clean_content FROM enriched_posts),
toks AS (
  SELECT rid, unnest(regexp_split_to_array(coalesce(clean_content, ''),
    '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS tok
  FROM numbered),
looked AS (
  SELECT t.rid, coalesce(e.valence, w.valence) AS v
  FROM toks t
  LEFT JOIN sentiment_lexicon e ON e.kind = 'emoticon' AND e.token = t.tok
  LEFT JOIN sentiment_lexicon w
    ON w.kind = 'word' AND e.token IS NULL
   AND w.token = lower(regexp_replace(t.tok, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g'))
  WHERE t.tok <> ''),
agg AS (SELECT rid, sum(v) AS s, count(v) AS matched FROM looked GROUP BY rid)
SELECT n.post_id, n.event_date, coalesce(a.matched, 0)::INTEGER AS matched,
       CASE WHEN coalesce(a.matched, 0) > 0 THEN round(a.s / sqrt(a.s * a.s + 15), 4) ELSE 0.0 END AS lexicon_score
FROM numbered n LEFT JOIN agg a USING (rid)
