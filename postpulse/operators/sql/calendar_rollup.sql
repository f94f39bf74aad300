WITH {kept},
parts AS (SELECT year(event_date)::BIGINT AS year, month(event_date)::BIGINT AS month,
                 day(event_date)::BIGINT AS day, sentiment_score FROM kept)
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, month, day, count(*) AS posts, count(sentiment_score) AS scored,
       avg(sentiment_score) AS mean_score
FROM parts GROUP BY ROLLUP (year, month, day)
