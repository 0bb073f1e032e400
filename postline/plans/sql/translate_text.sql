WITH
-- include: accepted_posts
,
-- include: lexicon_labels
SELECT id, lang, text, text_en FROM silver_en
