SELECT id FROM (SELECT DISTINCT author_id AS id FROM mentions WHERE author_id IS NOT NULL)
ORDER BY id LIMIT 100
