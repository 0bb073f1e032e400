WITH
-- include: accepted_posts
,
-- include: lexicon_labels
,
-- include: lexicon_gold
SELECT author_id, created_at, edit_history_tweet_ids, geo, lang, source, text, matching_rules, tag, text_en, sentiment_analysis, emotion_analysis, topic_detector, id, event_ts, event_date FROM lexicon_gold
