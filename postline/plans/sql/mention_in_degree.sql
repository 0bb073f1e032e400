WITH m AS (
  SELECT mention_id, target_id, min(author_id) AS author_id
  FROM mentions WHERE author_id IS NOT NULL GROUP BY mention_id, target_id)
SELECT target_id, count(*) AS mentions, count(DISTINCT author_id) AS authors,
       count(*) FILTER (WHERE author_id = target_id) AS self_mentions
FROM m GROUP BY target_id
