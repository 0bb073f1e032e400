silver AS (
  SELECT a.*, row_number() OVER () AS _rid FROM accepted a),
tokens AS (
  SELECT _rid, lang, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word,
         generate_subscripts(regexp_extract_all(lower(text), '\p{L}+'), 1) AS pos
  FROM silver WHERE text IS NOT NULL AND lang IS DISTINCT FROM 'en'),
dictionary AS (SELECT lang, word, min(word_en) AS word_en FROM word_map GROUP BY lang, word),
translated AS (
  SELECT t._rid, string_agg(coalesce(d.word_en, t.word), ' ' ORDER BY t.pos) AS text_en
  FROM tokens t LEFT JOIN dictionary d ON d.lang = t.lang AND d.word = t.word
  GROUP BY t._rid),
silver_en AS (
  SELECT s.*, CASE WHEN s.text IS NULL THEN NULL WHEN s.lang = 'en' THEN s.text
                   ELSE coalesce(x.text_en, '') END AS text_en
  FROM silver s LEFT JOIN translated x ON x._rid = s._rid),
cues AS (SELECT DISTINCT task, word, label, weight FROM label_lexicon),
en_tokens AS (
  SELECT _rid, unnest(regexp_extract_all(lower(text_en), '\p{L}+')) AS word
  FROM silver_en WHERE text_en IS NOT NULL),
scores AS (
  SELECT e._rid, c.task, c.label, sum(c.weight) AS score
  FROM en_tokens e JOIN cues c ON c.word = e.word GROUP BY 1, 2, 3),
best AS (
  SELECT _rid, task, arg_min(label, struct_pack(neg := -score, label := label)) AS label, max(score) AS score
  FROM scores WHERE task IN ('emotion', 'topic') AND score > 0 GROUP BY 1, 2),
polarity AS (
  SELECT _rid, sum(score) FILTER (WHERE label = 'POS') AS pos, sum(score) FILTER (WHERE label = 'NEG') AS neg
  FROM scores WHERE task = 'sentiment' GROUP BY 1),
labelled AS (
  SELECT s.*,
    CASE WHEN s.text_en IS NULL THEN NULL
         WHEN coalesce(p.pos, 0) > coalesce(p.neg, 0) THEN 'POS'
         WHEN coalesce(p.pos, 0) < coalesce(p.neg, 0) THEN 'NEG' ELSE 'NEU' END AS sentiment_analysis,
    CASE WHEN s.text_en IS NULL THEN NULL ELSE coalesce(be.label, 'neutral') END AS emotion_analysis,
    CASE WHEN s.text_en IS NULL THEN NULL ELSE coalesce(bt.label, 'other') END AS topic_detector
  FROM silver_en s
  LEFT JOIN polarity p ON p._rid = s._rid
  LEFT JOIN best be ON be._rid = s._rid AND be.task = 'emotion'
  LEFT JOIN best bt ON bt._rid = s._rid AND bt.task = 'topic')
