SELECT (SELECT count(*) FROM enriched_posts) AS posts,
       (SELECT count(*) FROM (SELECT DISTINCT author_id, author_acct, author_name,
               author_followers_count, author_following_count, author_statuses_count, is_bot
               FROM enriched_posts WHERE author_id IS NOT NULL)) AS authors,
       (SELECT count(*) FROM (SELECT unnest(tags) FROM enriched_posts)) AS post_tag_rows
