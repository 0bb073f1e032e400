WITH m AS (
  SELECT mention_id, target_id, min(author_id) AS author_id
  FROM mentions WHERE author_id IS NOT NULL GROUP BY mention_id, target_id),
known AS (
  SELECT DISTINCT json_extract_string(e, '$.id') AS id
  FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)),
roles AS (SELECT author_id AS id, 1 AS a, 0 AS t FROM m UNION ALL SELECT target_id, 0, 1 FROM m)
SELECT id, sum(a) AS as_author, sum(t) AS as_target FROM roles
WHERE id NOT IN (SELECT id FROM known WHERE id IS NOT NULL)
GROUP BY id
