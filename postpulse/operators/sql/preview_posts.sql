WITH d AS (SELECT DISTINCT * FROM enriched_posts),
ranked AS (
  SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, length(post_id) DESC NULLS LAST,
                                     post_id DESC NULLS LAST, favourites_count DESC NULLS LAST) AS rank, *
  FROM d)
SELECT rank::INTEGER AS rank, * EXCLUDE (rank) FROM ranked WHERE rank <= 5
