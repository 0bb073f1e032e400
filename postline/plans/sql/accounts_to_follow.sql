WITH rec AS (
  SELECT page_id, fetched_at, json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.username') AS username
  FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)),
latest AS (
  SELECT id, username, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, name DESC, username DESC) AS rk
  FROM rec WHERE id IS NOT NULL),
followed AS (
  SELECT id FROM latest WHERE rk = 1 AND lower(trim(username)) IN (SELECT lower(trim(username)) FROM feed_rules)),
pairs AS (SELECT DISTINCT author_id, target_id FROM mentions WHERE author_id <> target_id),
audience AS (SELECT DISTINCT author_id FROM pairs WHERE target_id IN (SELECT id FROM followed))
SELECT target_id AS id, count(*) FILTER (WHERE author_id IN (SELECT author_id FROM audience)) AS audience, count(*) AS authors
FROM pairs WHERE target_id NOT IN (SELECT id FROM followed) GROUP BY 1 HAVING audience > 0
