WITH {kept},
tagged AS (SELECT DISTINCT post_id, sentiment_score, unnest(tags) AS tag_name FROM kept),
clean AS (SELECT * FROM tagged WHERE tag_name IS NOT NULL)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS posts, avg(a.sentiment_score) AS mean_score
FROM clean a JOIN clean b ON a.post_id = b.post_id AND a.tag_name < b.tag_name
GROUP BY ALL
