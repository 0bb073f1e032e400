lexicon_gold AS (
  SELECT * EXCLUDE (_rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id, created_at ORDER BY id NULLS LAST) AS _rk
    FROM labelled WHERE author_id IS NOT NULL AND created_at IS NOT NULL) WHERE _rk = 1)
