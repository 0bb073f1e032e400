WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY scored_at DESC, model_version DESC) AS rk
  FROM model_outputs),
best AS (
  SELECT post_id, model_version, scored_at,
    list_sort(list_transform(list_filter(sentiment, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1] AS s,
    list_sort(list_transform(list_filter(emotion, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1] AS e,
    list_sort(list_transform(list_filter(topic, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1] AS t
  FROM runs WHERE rk = 1)
SELECT post_id, model_version, scored_at AT TIME ZONE 'UTC' AS scored_at,
       s.label AS sentiment, -s.neg AS sentiment_score, e.label AS emotion, -e.neg AS emotion_score,
       t.label AS topic, -t.neg AS topic_score
FROM best
