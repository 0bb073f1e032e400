WITH
-- include: accepted_posts
SELECT strftime(event_ts, '%Y-%m-%dT%H:%M:00.000Z') AS created_at, count(*) AS value
FROM accepted WHERE event_ts IS NOT NULL GROUP BY 1
