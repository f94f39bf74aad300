SELECT post_id, author_id, event_date, created_at, application_name, sentiment_score,
       reblogs_count, favourites_count, replies_count, quotes_count, visibility, language
FROM enriched_posts
WHERE event_date IN (DATE '2024-03-05', DATE '2024-03-06', DATE '2024-03-20')
