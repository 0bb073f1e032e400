WITH
-- include: accepted_posts
, ranked AS (
  SELECT CAST(enqueued_time AS DATE) AS ingest_date, reason, d_author_id, d_created_at, d_id,
         first_value(d_id) OVER (PARTITION BY reason IS NULL, d_author_id, d_created_at ORDER BY d_id NULLS LAST) AS kept,
         row_number() OVER (PARTITION BY reason IS NULL, d_author_id, d_created_at, d_id ORDER BY enqueued_time) AS nth
  FROM parsed)
SELECT ingest_date, CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN d_author_id IS NULL OR d_created_at IS NULL THEN 'no_key'
                         WHEN d_id IS DISTINCT FROM kept THEN 'merged' WHEN nth > 1 THEN 'repeat' ELSE 'gold' END AS fate,
       count(*) AS messages
FROM ranked GROUP BY 1, 2
