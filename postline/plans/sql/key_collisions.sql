WITH
-- include: accepted_posts
SELECT author_id, created_at, list_sort(list(DISTINCT id)) AS ids, list_sort(list(DISTINCT id))[1] AS kept
FROM accepted WHERE author_id IS NOT NULL AND created_at IS NOT NULL AND id IS NOT NULL
GROUP BY author_id, created_at HAVING count(DISTINCT id) > 1
