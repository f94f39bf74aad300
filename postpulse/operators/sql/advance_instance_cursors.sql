WITH {statuses},
ranked AS (
  SELECT instance, status_id,
         row_number() OVER (PARTITION BY instance ORDER BY length(status_id) DESC, status_id DESC) AS r
  FROM statuses WHERE status_id IS NOT NULL),
seen AS (SELECT instance, count(*) AS statuses_seen FROM statuses GROUP BY instance),
best AS (SELECT instance, status_id AS best FROM ranked WHERE r = 1),
found AS (SELECT s.instance, s.statuses_seen, b.best FROM seen s LEFT JOIN best b USING (instance))
SELECT coalesce(c.instance, f.instance) AS instance, c.since_id AS previous_since_id,
       CASE WHEN c.since_id IS NULL THEN f.best
            WHEN f.best IS NULL THEN c.since_id
            WHEN length(f.best) > length(c.since_id)
              OR (length(f.best) = length(c.since_id) AND f.best > c.since_id) THEN f.best
            ELSE c.since_id END AS since_id,
       coalesce(f.statuses_seen, 0) AS statuses_seen
FROM instance_cursors c FULL OUTER JOIN found f ON c.instance = f.instance
