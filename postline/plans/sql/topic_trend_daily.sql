WITH
-- include: accepted_posts
,
-- include: model_gold
, c AS (SELECT event_date, topic_detector, count(*) AS posts FROM gold WHERE event_date IS NOT NULL GROUP BY 1, 2)
SELECT event_date, topic_detector, posts, posts / sum(posts) OVER (PARTITION BY event_date) AS share FROM c
