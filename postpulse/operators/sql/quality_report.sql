WITH msg AS (
  SELECT CASE WHEN key IS NULL OR octet_length(key) = 0 THEN NULL ELSE decode(key) END AS k, timestamp AS t
  FROM post_messages),
msg_stats AS (
  SELECT 'post_messages' AS table_name, count(*) AS rows, count(*) FILTER (WHERE k IS NULL) AS null_keys,
         count(DISTINCT k) AS distinct_keys, max(t) AS newest,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM post_messages)) AS distinct_rows
  FROM msg),
post_stats AS (
  SELECT 'enriched_posts' AS table_name, count(*) AS rows, count(*) FILTER (WHERE post_id IS NULL) AS null_keys,
         count(DISTINCT post_id) AS distinct_keys, max(created_at) AS newest,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM enriched_posts)) AS distinct_rows
  FROM enriched_posts),
both_tables AS (SELECT * FROM msg_stats UNION ALL SELECT * FROM post_stats)
SELECT table_name, rows, null_keys, distinct_keys, rows - null_keys - distinct_keys AS duplicate_rows,
       rows - distinct_rows AS exact_duplicates, newest,
       floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(newest)) / 1000000)::BIGINT AS age_seconds
FROM both_tables
