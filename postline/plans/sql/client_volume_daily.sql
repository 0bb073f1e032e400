WITH
-- include: accepted_posts
, one AS (SELECT id, min(event_date) AS event_date, min(source) AS source FROM accepted WHERE id IS NOT NULL GROUP BY id),
c AS (SELECT event_date, source, count(*) AS posts FROM one WHERE event_date IS NOT NULL GROUP BY 1, 2)
SELECT event_date, source, posts, posts / sum(posts) OVER (PARTITION BY event_date) AS share FROM c
