WITH
-- include: accepted_posts
,
-- include: model_gold
, posts AS (
  SELECT topic_detector AS topic, date_trunc('hour', event_ts) AS h FROM gold
  WHERE event_ts IS NOT NULL AND topic_detector IS NOT NULL),
span AS (SELECT min(h) AS low, max(h) AS high FROM posts),
grid AS (
  SELECT t.topic, unnest(generate_series(low, high, INTERVAL 1 HOUR)) AS h FROM (SELECT DISTINCT topic FROM posts) t, span),
hourly AS (
  SELECT g.topic, g.h, count(p.h) AS posts FROM grid g LEFT JOIN posts p ON p.topic = g.topic AND p.h = g.h GROUP BY 1, 2),
based AS (
  SELECT *, sum(posts) OVER w AS before, count(*) OVER w AS hours FROM hourly
  WINDOW w AS (PARTITION BY topic ORDER BY h ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING))
SELECT topic, h AS hour_start, posts, before / 168 AS baseline FROM based
WHERE hours = 168 AND posts >= 5 AND posts * 168 >= before * 3
