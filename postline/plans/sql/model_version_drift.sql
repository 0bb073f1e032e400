WITH labelled AS (
  SELECT post_id, scored_at, model_version,
    list_sort(list_transform(list_filter(sentiment, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1].label AS sentiment,
    list_sort(list_transform(list_filter(emotion, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1].label AS emotion,
    list_sort(list_transform(list_filter(topic, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1].label AS topic,
    row_number() OVER (PARTITION BY post_id ORDER BY scored_at, model_version) AS first_rk,
    row_number() OVER (PARTITION BY post_id ORDER BY scored_at DESC, model_version DESC) AS last_rk,
    count(*) OVER (PARTITION BY post_id) AS runs
  FROM model_outputs),
pairs AS (
  SELECT f.post_id,
         f.sentiment IS DISTINCT FROM l.sentiment AS cs,
         f.emotion IS DISTINCT FROM l.emotion AS ce,
         f.topic IS DISTINCT FROM l.topic AS ct
  FROM labelled f JOIN labelled l ON f.post_id = l.post_id AND f.first_rk = 1 AND l.last_rk = 1
  WHERE f.runs >= 2)
SELECT 'sentiment' AS model, count(*) AS rescored, count(*) FILTER (WHERE cs) AS changed FROM pairs
UNION ALL
SELECT 'emotion', count(*), count(*) FILTER (WHERE ce) FROM pairs
UNION ALL
SELECT 'topic', count(*), count(*) FILTER (WHERE ct) FROM pairs
