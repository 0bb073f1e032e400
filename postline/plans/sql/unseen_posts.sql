WITH
-- include: accepted_posts
, before AS (
  SELECT DISTINCT author_id, created_at FROM accepted
  WHERE enqueued_time < TIMESTAMP '2026-10-19 00:00:00' AND author_id IS NOT NULL AND created_at IS NOT NULL)
SELECT author_id, created_at, edit_history_tweet_ids, geo, lang, source, text, matching_rules, tag, id, event_ts, event_date FROM accepted a
WHERE a.enqueued_time >= TIMESTAMP '2026-10-19 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM before b WHERE b.author_id = a.author_id AND b.created_at = a.created_at)
