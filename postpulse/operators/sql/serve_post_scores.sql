WITH {kept},
latest AS (
  SELECT post_id, model_version, score FROM (
    SELECT *, row_number() OVER (
      PARTITION BY post_id, model_version ORDER BY scored_at DESC NULLS LAST, score DESC NULLS LAST) AS rn
    FROM post_scores)
  WHERE rn = 1),
chosen AS (
  SELECT k.post_id, k.event_date, coalesce(x.score, b.score, a.score, k.sentiment_score) AS score,
         CASE WHEN x.score IS NOT NULL THEN 'xfmr-0.3' WHEN b.score IS NOT NULL THEN 'lex-1.1'
              WHEN a.score IS NOT NULL THEN 'lex-1.0' WHEN k.sentiment_score IS NOT NULL THEN 'stored' END AS source
  FROM kept k
  LEFT JOIN latest x ON x.post_id = k.post_id AND x.model_version = 'xfmr-0.3'
  LEFT JOIN latest b ON b.post_id = k.post_id AND b.model_version = 'lex-1.1'
  LEFT JOIN latest a ON a.post_id = k.post_id AND a.model_version = 'lex-1.0')
SELECT *, CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative'
               WHEN score IS NOT NULL THEN 'neutral' END AS label
FROM chosen
