WITH
-- include: accepted_posts
, one AS (SELECT id, any_value(event_date) AS event_date, any_value(text) AS text
          FROM accepted WHERE id IS NOT NULL GROUP BY id),
tags AS (SELECT id, event_date, unnest(list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1))) AS hashtag
         FROM one WHERE event_date IS NOT NULL AND text IS NOT NULL),
counts AS (SELECT event_date, hashtag, count(*) AS posts FROM tags GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY posts DESC, hashtag) AS rank FROM counts)
SELECT event_date, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM ranked WHERE rank <= 10
