-- One row per element of every body that is a JSON array; status_id only when the id is a JSON string.
statuses AS (
  SELECT page_id, instance, fetched_at, position,
         CASE WHEN json_type(s, '$.id') = 'VARCHAR' THEN json_extract_string(s, '$.id') END AS status_id,
         json_extract_string(s, '$.created_at') AS created_at
  FROM (
    SELECT page_id, instance, fetched_at, i::INTEGER AS position, json_extract(body, '$[' || i || ']') AS s
    FROM (
      SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS i FROM status_pages
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY')))
