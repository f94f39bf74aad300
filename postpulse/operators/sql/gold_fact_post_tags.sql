SELECT post_id, unnest(tags) AS tag_name, event_date, sentiment_score FROM enriched_posts
