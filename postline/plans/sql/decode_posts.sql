WITH
-- include: accepted_posts
SELECT d_author_id AS author_id, d_created_at AS created_at, d_edit_history_tweet_ids AS edit_history_tweet_ids, d_geo AS geo, d_lang AS lang, d_source AS source, d_text AS text, d_matching_rules AS matching_rules, d_tag AS tag FROM parsed
