WITH
-- include: accepted_posts
,
-- include: lexicon_labels
SELECT id, text_en, topic_detector FROM labelled
