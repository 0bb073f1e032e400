WITH
-- include: accepted_posts
SELECT id, raw_text AS text, text AS repaired, raw_text <> text AS changed FROM accepted WHERE raw_text IS NOT NULL
