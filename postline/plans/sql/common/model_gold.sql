first_posts AS (
  SELECT * EXCLUDE (_rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id, created_at ORDER BY id NULLS LAST) AS _rk
    FROM accepted WHERE author_id IS NOT NULL AND created_at IS NOT NULL) WHERE _rk = 1),
latest_runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY scored_at DESC, model_version DESC) AS _rk
    FROM model_outputs) WHERE _rk = 1),
run_labels AS (
  SELECT post_id,
    list_sort(list_transform(list_filter(sentiment, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1].label AS sentiment_analysis,
    list_sort(list_transform(list_filter(emotion, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1].label AS emotion_analysis,
    list_sort(list_transform(list_filter(topic, lambda x: x.score IS NOT NULL),
                             lambda x: struct_pack(neg := -x.score, label := x.label)))[1].label AS topic_detector
  FROM latest_runs),
gold AS (
  SELECT f.author_id, f.created_at, f.edit_history_tweet_ids, f.geo, f.lang, f.source, f.text, f.matching_rules,
         f.tag, CAST(NULL AS VARCHAR) AS text_en, l.sentiment_analysis, l.emotion_analysis, l.topic_detector,
         f.id, f.event_ts, f.event_date
  FROM first_posts f LEFT JOIN run_labels l ON f.id = l.post_id)
