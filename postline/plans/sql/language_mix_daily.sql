WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT event_date, lang, count(*) AS posts, count(*) FILTER (WHERE lang IS DISTINCT FROM 'en') AS translated
FROM gold WHERE event_date IS NOT NULL GROUP BY 1, 2
