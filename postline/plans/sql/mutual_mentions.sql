WITH m AS (
  SELECT mention_id, target_id, min(author_id) AS author_id
  FROM mentions WHERE author_id IS NOT NULL GROUP BY mention_id, target_id),
d AS (SELECT author_id AS a, target_id AS b, count(*) AS n FROM m WHERE author_id <> target_id GROUP BY 1, 2)
SELECT x.a AS account_a, x.b AS account_b, x.n AS a_to_b, y.n AS b_to_a
FROM d x JOIN d y ON x.a = y.b AND x.b = y.a
WHERE x.a < x.b
