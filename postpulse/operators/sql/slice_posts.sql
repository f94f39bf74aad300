WITH {kept}
SELECT post_id, author_id, event_date, created_at, application_name, sentiment_score,
       reblogs_count, favourites_count, replies_count, quotes_count, visibility, language
FROM kept
WHERE event_date >= DATE '2024-03-10' AND event_date < DATE '2024-03-17'
  AND list_contains(tags, 'fedisky')
