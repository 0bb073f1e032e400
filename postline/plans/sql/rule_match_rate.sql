WITH
-- include: accepted_posts
, rec AS (
  SELECT json_extract_string(e, '$.id') AS id, lower(trim(json_extract_string(e, '$.username'))) AS handle
  FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)),
followed AS (
  SELECT DISTINCT rule_id, id FROM rec JOIN feed_rules r ON lower(trim(r.username)) = handle WHERE id IS NOT NULL),
days AS (SELECT CAST(enqueued_time AS DATE) AS ingest_date, count(*) AS bus_messages FROM parsed GROUP BY 1),
matched AS (
  SELECT rule_id, CAST(enqueued_time AS DATE) AS ingest_date, count(*) AS posts
  FROM accepted a JOIN followed f ON f.id = a.author_id GROUP BY 1, 2)
SELECT r.rule_id, d.ingest_date, coalesce(posts, 0) AS posts, bus_messages, coalesce(posts, 0) / bus_messages AS share
FROM days d CROSS JOIN (SELECT DISTINCT rule_id FROM feed_rules) r LEFT JOIN matched m ON m.rule_id = r.rule_id AND m.ingest_date = d.ingest_date
