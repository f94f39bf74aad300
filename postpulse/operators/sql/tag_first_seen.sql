WITH {kept},
tagged AS (SELECT DISTINCT post_id, event_date, unnest(tags) AS tag_name FROM kept),
per_day AS (SELECT tag_name, event_date, count(*) AS posts FROM tagged
            WHERE tag_name IS NOT NULL GROUP BY ALL)
SELECT tag_name, min(event_date) AS first_date, arg_min(posts, event_date) AS posts_first_day,
       sum(posts)::BIGINT AS total_posts
FROM per_day GROUP BY tag_name
