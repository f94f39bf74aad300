SELECT post_id, author_id, event_date, created_at, application_name, sentiment_score,
       reblogs_count, favourites_count, replies_count, quotes_count, visibility, language
FROM enriched_posts
