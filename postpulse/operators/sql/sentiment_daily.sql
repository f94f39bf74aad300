WITH {kept}
SELECT event_date, count(*) AS posts, count(sentiment_score) AS scored,
       avg(sentiment_score) AS mean_score,
       count(*) FILTER (WHERE sentiment_score >= 0.05) AS positive,
       count(*) FILTER (WHERE sentiment_score > -0.05 AND sentiment_score < 0.05) AS neutral,
       count(*) FILTER (WHERE sentiment_score <= -0.05) AS negative
FROM kept GROUP BY event_date
