WITH
-- include: accepted_posts
,
-- include: lexicon_labels
,
-- include: lexicon_gold
SELECT author_id, count(*) FILTER (WHERE sentiment_analysis = 'POS') AS Positive,
       count(*) FILTER (WHERE sentiment_analysis = 'NEG') AS Negative,
       count(*) FILTER (WHERE sentiment_analysis = 'NEU') AS Neutral
FROM lexicon_gold GROUP BY author_id
