WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, model_version
                                 ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM post_scores) WHERE rn = 1)
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS score_date, model_version, count(*) AS posts,
       count(*) FILTER (WHERE score IS NULL) AS failed, avg(score) AS mean_score,
       CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score >= 0.05) / count(score) END AS positive_share
FROM latest GROUP BY ALL
