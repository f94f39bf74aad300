WITH {kept}, {current_authors},
totals AS (
  SELECT author_id, count(*) AS posts, count(sentiment_score) AS scored,
         avg(sentiment_score) AS mean_score,
         sum(reblogs_count)::BIGINT AS reblogs, sum(favourites_count)::BIGINT AS favourites,
         sum(replies_count)::BIGINT AS replies, sum(quotes_count)::BIGINT AS quotes
  FROM kept WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT t.author_id, c.author_acct, c.author_name, c.author_followers_count, t.posts, t.scored,
       t.mean_score, t.reblogs, t.favourites, t.replies, t.quotes
FROM totals t LEFT JOIN current_authors c USING (author_id)
