WITH rec AS (
  SELECT page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, json_extract_string(e, '$.id') AS id,
         json_extract_string(e, '$.name') AS name
  FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)),
latest AS (
  SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, name DESC) AS rk
  FROM rec WHERE id IS NOT NULL)
SELECT h.id, h.name, min(h.fetched_at) AS first_seen, max(h.fetched_at) AS last_seen,
       coalesce(bool_or(l.name IS NOT DISTINCT FROM h.name), false) AS current
FROM rec h LEFT JOIN latest l ON l.id = h.id AND l.rk = 1
WHERE h.id IS NOT NULL
GROUP BY h.id, h.name
