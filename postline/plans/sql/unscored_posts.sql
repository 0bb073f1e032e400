WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT id, author_id, created_at, event_ts FROM gold
WHERE id IS NULL OR id NOT IN (SELECT post_id FROM model_outputs WHERE post_id IS NOT NULL)
