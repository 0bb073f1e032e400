WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT author_id, created_at, edit_history_tweet_ids, geo, lang, source, text, matching_rules, tag, text_en, sentiment_analysis, emotion_analysis, topic_detector, id, event_ts, event_date FROM gold
WHERE event_ts > (SELECT max(event_ts) FROM gold) - INTERVAL 60 SECOND
  AND author_id IS NOT NULL AND sentiment_analysis IS NOT NULL
