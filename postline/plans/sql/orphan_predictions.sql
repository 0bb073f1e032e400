WITH
-- include: accepted_posts
SELECT post_id, count(*) AS runs, max(scored_at) AT TIME ZONE 'UTC' AS last_scored_at
FROM model_outputs WHERE post_id NOT IN (SELECT id FROM accepted WHERE id IS NOT NULL)
GROUP BY post_id
