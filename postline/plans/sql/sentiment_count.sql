WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT count(*) AS value FROM gold
WHERE author_id = (SELECT author_id FROM gold WHERE author_id IS NOT NULL GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 1) AND sentiment_analysis = 'POS'
