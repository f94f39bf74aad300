WITH {kept},
terms AS (SELECT DISTINCT lower(trim(term)) AS term, owner FROM watch_terms WHERE trim(term) <> ''),
keys AS (
  SELECT post_id, lower(regexp_replace(t, '^[^\pL\pN]+|[^\pL\pN]+$', '', 'g')) AS term
  FROM (SELECT post_id, unnest(regexp_split_to_array(coalesce(clean_content, ''),
    '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS t FROM kept)
  UNION
  SELECT post_id, lower(t) FROM (SELECT post_id, unnest(tags) AS t FROM kept)),
scores AS (
  SELECT term, event_date, sentiment_score AS s FROM keys JOIN kept USING (post_id)
  WHERE s IS NOT NULL AND term IN (SELECT term FROM terms)),
days AS (
  SELECT term, event_date, count(*) AS scored, avg(s) AS mean_score, var_samp(s) AS v
  FROM scores GROUP BY ALL),
based AS (
  SELECT d.term, d.event_date, d.scored, d.mean_score, d.v,
         count(b.s) AS base_scored, avg(b.s) AS base_mean, var_samp(b.s) AS w
  FROM days d LEFT JOIN scores b
    ON b.term = d.term AND b.event_date < d.event_date AND b.event_date >= d.event_date - 7
  GROUP BY ALL),
judged AS (
  SELECT *, CASE WHEN v + w > 0 THEN (mean_score - base_mean) / sqrt(v / scored + w / base_scored) END AS z_score
  FROM based)
SELECT term, event_date, scored, mean_score, base_scored, base_mean, z_score,
       CASE WHEN z_score <= -3 THEN 'drop' WHEN z_score >= 3 THEN 'rise' END AS alert,
       (SELECT coalesce(list(DISTINCT owner ORDER BY owner) FILTER (WHERE owner IS NOT NULL), [])
        FROM terms t WHERE t.term = judged.term) AS owners
FROM judged
