WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT author_id, created_at, edit_history_tweet_ids, geo, lang, source, text, matching_rules, tag, text_en, sentiment_analysis, emotion_analysis, topic_detector, id, event_ts, event_date FROM gold WHERE author_id = (SELECT author_id FROM gold WHERE author_id IS NOT NULL GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 1)
