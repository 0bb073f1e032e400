WITH m AS (
  SELECT mention_id, target_id, min(author_id) AS author_id
  FROM mentions WHERE author_id IS NOT NULL GROUP BY mention_id, target_id),
seeds AS (
  SELECT target_id FROM mentions GROUP BY target_id
  ORDER BY count(DISTINCT mention_id) DESC, target_id LIMIT 2),
r AS (SELECT target_id, author_id,
             row_number() OVER (PARTITION BY target_id ORDER BY mention_id DESC) AS rk FROM m),
h1 AS (SELECT author_id, target_id, 1 AS hop FROM r WHERE rk <= 10 AND target_id IN (SELECT target_id FROM seeds)),
h2 AS (SELECT author_id, target_id, 2 AS hop FROM r WHERE rk <= 10 AND target_id IN (SELECT DISTINCT author_id FROM h1))
SELECT * FROM h1 UNION ALL SELECT * FROM h2
