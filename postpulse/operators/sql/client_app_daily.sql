WITH {kept},
per_app AS (SELECT event_date, application_name, count(*) AS posts, avg(sentiment_score) AS mean_score
            FROM kept GROUP BY ALL)
SELECT event_date, application_name, posts,
       posts / sum(posts) OVER (PARTITION BY event_date) AS share, mean_score
FROM per_app
