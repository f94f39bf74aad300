WITH {kept},
tagged AS (SELECT DISTINCT post_id, event_date, sentiment_score, unnest(tags) AS tag_name FROM kept),
per_day AS (
  SELECT event_date, tag_name, count(*) AS posts, avg(sentiment_score) AS mean_score
  FROM tagged WHERE tag_name IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY posts DESC, tag_name ASC) AS rank
  FROM per_day)
SELECT event_date, rank::INTEGER AS rank, tag_name, posts, mean_score FROM ranked WHERE rank <= 10
