WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT author_id, emotion_analysis, count(*) AS value FROM gold WHERE sentiment_analysis IS NOT NULL GROUP BY 1, 2
