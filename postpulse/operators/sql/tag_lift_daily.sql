WITH {kept},
tagged AS (SELECT DISTINCT post_id, event_date, unnest(tags) AS tag_name FROM kept),
per_tag AS (SELECT tag_name, event_date, count(*) AS posts FROM tagged WHERE tag_name IS NOT NULL GROUP BY ALL),
totals AS (SELECT event_date, count(*) AS day_posts FROM kept GROUP BY event_date),
trailing_totals AS (
  SELECT t.event_date, t.day_posts,
         (SELECT sum(p.day_posts) FROM totals p
           WHERE p.event_date >= t.event_date - 7 AND p.event_date < t.event_date) AS trailing_day_posts
  FROM totals t),
with_trailing AS (
  SELECT a.tag_name, a.event_date, a.posts,
         coalesce((SELECT sum(b.posts) FROM per_tag b
                    WHERE b.tag_name = a.tag_name AND b.event_date >= a.event_date - 7
                      AND b.event_date < a.event_date), 0) AS trailing_posts
  FROM per_tag a)
SELECT w.tag_name, w.event_date, w.posts, w.posts / t.day_posts AS share,
       CASE WHEN t.trailing_day_posts > 0 THEN w.trailing_posts / t.trailing_day_posts END AS trailing_share,
       CASE WHEN t.trailing_day_posts > 0 AND w.trailing_posts > 0
            THEN (w.posts / t.day_posts) / (w.trailing_posts / t.trailing_day_posts) END AS lift
FROM with_trailing w JOIN trailing_totals t USING (event_date)
