WITH
-- include: accepted_posts
,
-- include: model_gold
, rec AS (
  SELECT page_id, fetched_at, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.username') AS username
  FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)),
latest AS (
  SELECT id, lower(trim(username)) AS handle,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, name DESC, username DESC) AS rk
  FROM rec WHERE id IS NOT NULL),
named AS (
  SELECT DISTINCT author_id, created_at, sentiment_analysis AS s, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle
  FROM gold)
SELECT l.id, count(*) AS posts, count(DISTINCT author_id) AS authors, count(*) FILTER (WHERE s = 'POS') AS positive,
       count(*) FILTER (WHERE s = 'NEG') AS negative, count(*) FILTER (WHERE s = 'NEU') AS neutral
FROM named n JOIN latest l ON l.rk = 1 AND l.handle = n.handle AND l.id <> n.author_id GROUP BY 1
