WITH
-- include: accepted_posts
SELECT author_id, created_at, edit_history_tweet_ids, geo, lang, source, text, matching_rules, tag, id, event_ts, event_date FROM accepted
