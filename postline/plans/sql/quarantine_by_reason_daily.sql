WITH
-- include: accepted_posts
SELECT CAST(enqueued_time AS DATE) AS enqueue_date, reason, count(*) AS messages, count(DISTINCT body) AS bodies
FROM parsed WHERE reason IS NOT NULL GROUP BY 1, 2
