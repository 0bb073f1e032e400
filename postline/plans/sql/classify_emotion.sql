WITH
-- include: accepted_posts
,
-- include: lexicon_labels
SELECT id, text_en, emotion_analysis FROM labelled
