WITH
-- include: accepted_posts
, w AS (
  SELECT date_trunc('minute', event_ts) - to_minutes(o) AS window_start
  FROM accepted, unnest(range(0, 5)) AS r(o) WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS value FROM w GROUP BY window_start
