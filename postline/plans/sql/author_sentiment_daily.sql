WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT author_id, event_date, count(*) FILTER (WHERE sentiment_analysis = 'POS') AS Positive,
       count(*) FILTER (WHERE sentiment_analysis = 'NEG') AS Negative,
       count(*) FILTER (WHERE sentiment_analysis = 'NEU') AS Neutral
FROM gold WHERE event_date IS NOT NULL GROUP BY author_id, event_date
