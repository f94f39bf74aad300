WITH {statuses},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY instance, status_id
                                 ORDER BY fetched_at DESC, page_id DESC, position ASC) AS rn
    FROM statuses WHERE status_id IS NOT NULL)
  WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance ORDER BY length(status_id) DESC, status_id DESC) AS r
  FROM latest)
SELECT instance, r::INTEGER AS rank, status_id, page_id, created_at FROM ranked WHERE r <= 40
