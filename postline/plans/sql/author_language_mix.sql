WITH
-- include: accepted_posts
,
-- include: model_gold
, c AS (SELECT author_id, lang, count(*) AS posts FROM gold GROUP BY 1, 2)
SELECT author_id, lang, posts, posts / sum(posts) OVER (PARTITION BY author_id) AS share FROM c
