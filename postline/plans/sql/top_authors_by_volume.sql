WITH
-- include: accepted_posts
,
-- include: model_gold
SELECT CAST(row_number() OVER (ORDER BY posts DESC, author_id NULLS LAST) AS INTEGER) AS rank, author_id, posts
FROM (SELECT author_id, count(*) AS posts FROM gold GROUP BY author_id)
ORDER BY posts DESC, author_id NULLS LAST LIMIT 10
