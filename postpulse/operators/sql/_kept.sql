-- Kept rows: one per non-null post_id, the copy greatest in
-- (event_date, created_at, favourites, reblogs, replies, quotes, score), nulls lowest,
-- then greatest in the small author, client, visibility and language columns.
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY post_id
      ORDER BY event_date DESC NULLS LAST, created_at DESC NULLS LAST,
               favourites_count DESC NULLS LAST, reblogs_count DESC NULLS LAST,
               replies_count DESC NULLS LAST, quotes_count DESC NULLS LAST,
               sentiment_score DESC NULLS LAST,
               author_id DESC NULLS LAST, author_acct DESC NULLS LAST, author_name DESC NULLS LAST,
               author_followers_count DESC NULLS LAST, author_following_count DESC NULLS LAST,
               author_statuses_count DESC NULLS LAST, is_bot DESC NULLS LAST,
               application_name DESC NULLS LAST, visibility DESC NULLS LAST,
               language DESC NULLS LAST) AS rn
    FROM enriched_posts WHERE post_id IS NOT NULL)
  WHERE rn = 1)
