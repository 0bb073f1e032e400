WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT * FROM gold
