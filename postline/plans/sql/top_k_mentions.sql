WITH m AS (
  SELECT mention_id, target_id, min(author_id) AS author_id
  FROM mentions WHERE author_id IS NOT NULL GROUP BY mention_id, target_id),
r AS (SELECT target_id, mention_id, author_id,
             row_number() OVER (PARTITION BY target_id ORDER BY mention_id DESC) AS rank FROM m)
SELECT target_id, CAST(rank AS INTEGER) AS rank, mention_id, author_id FROM r WHERE rank <= 10
