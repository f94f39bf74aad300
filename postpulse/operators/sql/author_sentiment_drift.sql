WITH {kept},
weekly AS (
  SELECT author_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(*) AS posts,
         count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score
  FROM kept WHERE author_id IS NOT NULL GROUP BY ALL),
prev AS (
  SELECT author_id, week_start,
         lag(mean_score) OVER (PARTITION BY author_id ORDER BY week_start) AS previous_mean
  FROM weekly WHERE mean_score IS NOT NULL)
SELECT w.author_id, w.week_start, w.posts, w.scored, w.mean_score, p.previous_mean,
       w.mean_score - p.previous_mean AS change
FROM weekly w LEFT JOIN prev p USING (author_id, week_start)
