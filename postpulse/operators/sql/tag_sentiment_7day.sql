WITH {kept},
tagged AS (SELECT DISTINCT post_id, event_date, sentiment_score, unnest(tags) AS tag_name FROM kept),
clean AS (SELECT * FROM tagged WHERE tag_name IS NOT NULL),
days AS (SELECT DISTINCT tag_name, event_date FROM clean)
SELECT d.tag_name, d.event_date,
       count(*) FILTER (WHERE c.event_date = d.event_date) AS posts_day,
       count(*) AS posts_7d, avg(c.sentiment_score) AS mean_7d
FROM days d JOIN clean c
  ON c.tag_name = d.tag_name AND c.event_date BETWEEN d.event_date - INTERVAL 6 day AND d.event_date
GROUP BY ALL
