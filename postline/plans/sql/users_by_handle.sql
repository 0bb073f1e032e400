WITH rec AS (
  SELECT page_id, fetched_at, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.username') AS username
  FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)),
latest AS (
  SELECT id, name, username,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, name DESC, username DESC) AS rk
  FROM rec WHERE id IS NOT NULL)
SELECT id, name, username FROM latest
WHERE rk = 1 AND lower(trim(username)) IN (SELECT lower(trim(username)) FROM feed_rules)
