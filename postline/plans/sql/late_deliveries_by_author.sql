WITH
-- include: accepted_posts
, l AS (SELECT author_id, (epoch_us(enqueued_time) - epoch_us(event_ts)) / 1e6 AS lag
          FROM accepted WHERE author_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT author_id, count(*) AS deliveries, count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag_seconds
FROM l GROUP BY author_id
