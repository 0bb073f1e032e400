WITH
-- include: accepted_posts
SELECT count(*) AS n FROM accepted
WHERE event_ts > (SELECT max(event_ts) FROM accepted) - INTERVAL 60 SECOND
