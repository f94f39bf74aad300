WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, model_version
                                 ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM post_scores) WHERE rn = 1 AND score IS NOT NULL),
labelled AS (SELECT *, CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative'
                            ELSE 'neutral' END AS label FROM latest)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS posts,
       count(*) FILTER (WHERE a.label = b.label) AS agree,
       count(*) FILTER (WHERE a.label = b.label) / count(*) AS agreement,
       avg(abs(a.score - b.score)) AS mean_abs_diff
FROM labelled a JOIN labelled b ON a.post_id = b.post_id AND a.model_version < b.model_version
GROUP BY ALL
