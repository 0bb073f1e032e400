WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS posts,
       count(*) FILTER (WHERE sentiment_analysis = 'POS') AS Positive,
       count(*) FILTER (WHERE sentiment_analysis = 'NEG') AS Negative,
       count(*) FILTER (WHERE sentiment_analysis = 'NEU') AS Neutral,
       count(*) FILTER (WHERE sentiment_analysis IS NULL) AS unlabelled
FROM gold WHERE event_ts IS NOT NULL GROUP BY 1
