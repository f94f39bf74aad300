SELECT post_id, event_date, sentiment_score,
       CASE WHEN sentiment_score IS NULL THEN NULL
            WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS label
FROM enriched_posts
