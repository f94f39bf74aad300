SELECT DISTINCT event_date, year(event_date)::BIGINT AS year, month(event_date)::BIGINT AS month,
       day(event_date)::BIGINT AS day
FROM enriched_posts WHERE event_date IS NOT NULL
