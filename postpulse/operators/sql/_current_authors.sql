-- One row per author: the profile of the latest row, plus the author's row count.
current_authors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT author_id, author_acct, author_name, author_followers_count, author_following_count,
           author_statuses_count, is_bot,
           count(*) OVER (PARTITION BY author_id) AS posts,
           row_number() OVER (
             PARTITION BY author_id
             ORDER BY event_date DESC NULLS LAST, created_at DESC NULLS LAST,
                      length(post_id) DESC NULLS LAST, post_id DESC NULLS LAST,
                      author_followers_count DESC NULLS LAST, author_statuses_count DESC NULLS LAST,
                      author_following_count DESC NULLS LAST, author_name DESC NULLS LAST,
                      author_acct DESC NULLS LAST, is_bot DESC NULLS LAST) AS rn
    FROM enriched_posts WHERE author_id IS NOT NULL)
  WHERE rn = 1)
