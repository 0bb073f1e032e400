WITH
-- include: accepted_posts
, one AS (SELECT id, any_value(event_date) AS event_date, any_value(matching_rules) AS matching_rules, any_value(tag) AS tag
          FROM accepted WHERE id IS NOT NULL GROUP BY id),
tags AS (
  SELECT id, event_date, unnest(list_distinct(list_filter(list_concat(
           coalesce(CASE WHEN try(json_type(matching_rules)) = 'ARRAY'
                         THEN json_extract_string(matching_rules, '$[*].tag') END, []), [tag]),
           lambda t: t IS NOT NULL))) AS tag
  FROM one WHERE event_date IS NOT NULL)
SELECT event_date, tag, count(*) AS posts FROM tags GROUP BY event_date, tag
