WITH
-- include: accepted_posts
,
-- include: lexicon_labels
SELECT id, text_en, sentiment_analysis FROM labelled
