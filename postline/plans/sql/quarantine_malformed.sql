WITH
-- include: accepted_posts
SELECT bus_partition, sequence_number, enqueued_time, body, reason FROM parsed WHERE reason IS NOT NULL
