WITH {kept},
ranked AS (
  SELECT event_date, post_id, author_id, sentiment_score,
         (reblogs_count::BIGINT + favourites_count + replies_count + quotes_count) AS engagement,
         row_number() OVER (PARTITION BY event_date
                            ORDER BY (reblogs_count::BIGINT + favourites_count + replies_count + quotes_count) DESC,
                                     length(post_id), post_id) AS rank
  FROM kept)
SELECT event_date, rank::INTEGER AS rank, post_id, author_id, engagement, sentiment_score
FROM ranked WHERE rank <= 5
