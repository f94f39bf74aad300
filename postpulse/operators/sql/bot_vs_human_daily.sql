WITH {kept}
SELECT event_date, is_bot, count(*) AS posts, count(DISTINCT author_id) AS authors,
       count(sentiment_score) AS scored, avg(sentiment_score) AS mean_score
FROM kept GROUP BY event_date, is_bot
