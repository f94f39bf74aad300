SELECT DISTINCT unnest(tags) AS tag_name FROM enriched_posts
