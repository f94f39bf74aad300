WITH {kept},
tagged AS (SELECT DISTINCT post_id, sentiment_score, unnest(tags) AS tag_name FROM kept)
SELECT tag_name, count(*) AS posts, count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score
FROM tagged WHERE tag_name IS NOT NULL GROUP BY tag_name
