WITH
-- include: accepted_posts
SELECT id, count(*) AS row_count, count(DISTINCT (bus_partition, sequence_number)) AS messages,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued
FROM accepted WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
