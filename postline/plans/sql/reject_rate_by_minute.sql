WITH
-- include: accepted_posts
SELECT date_trunc('minute', enqueued_time) AS minute_start, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM parsed GROUP BY 1
