WITH
-- include: accepted_posts
, lags AS (SELECT event_ts, (epoch_us(enqueued_time) - epoch_us(event_ts)) / 1e6 AS lag FROM accepted WHERE event_ts IS NOT NULL)
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS messages, count(*) FILTER (WHERE lag > 60) AS late,
       max(lag) AS max_lag_seconds
FROM lags GROUP BY 1
