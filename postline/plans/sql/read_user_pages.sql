SELECT page_id, lookup, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.username') AS username
FROM user_pages, unnest(json_extract(response, '$.data[*]')) AS t(e)
