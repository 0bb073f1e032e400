WITH
-- include: accepted_posts
, one AS (
  SELECT id, min(author_id) AS author_id, min(event_ts) AS event_ts FROM accepted
  WHERE id IS NOT NULL AND author_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY id),
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) >= 300000000 THEN 1 ELSE 0 END AS new
  FROM one WINDOW w AS (PARTITION BY author_id ORDER BY event_ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY author_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT author_id, min(event_ts) AS session_start, max(event_ts) AS last_post_at, count(*) AS posts
FROM s GROUP BY author_id, sid
