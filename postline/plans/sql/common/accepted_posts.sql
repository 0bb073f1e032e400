msg AS (
  SELECT *, try(decode(body)) AS _txt FROM post_messages),
esc AS (
  SELECT *, replace(replace(replace(_txt, chr(13), '\r'), chr(10), '\n'), chr(9), '\t') AS _j FROM msg),
checked AS (
  SELECT *,
    CASE WHEN _txt IS NULL THEN 'not_utf8'
         WHEN NOT coalesce(try(json_valid(_j)), false) OR try(json_type(_j)) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(try(json_type(_j, '$.data')), 'NULL') <> 'OBJECT' THEN 'no_data'
    END AS reason
  FROM esc),
parsed AS (
  SELECT bus_partition, sequence_number, enqueued_time AT TIME ZONE 'UTC' AS enqueued_time, body, reason,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.id') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.id') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.id')::VARCHAR END END AS d_id,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.author_id') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.author_id') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.author_id')::VARCHAR END END AS d_author_id,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.created_at') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.created_at') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.created_at')::VARCHAR END END AS d_created_at,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.edit_history_tweet_ids') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.edit_history_tweet_ids') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.edit_history_tweet_ids')::VARCHAR END END AS d_edit_history_tweet_ids,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.geo') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.geo') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.geo')::VARCHAR END END AS d_geo,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.lang') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.lang') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.lang')::VARCHAR END END AS d_lang,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.source') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.source') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.source')::VARCHAR END END AS d_source,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.text') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.text') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.text')::VARCHAR END END AS d_text,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.matching_rules') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.matching_rules') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.matching_rules')::VARCHAR END END AS d_matching_rules,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.data.tag') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.data.tag') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.data.tag')::VARCHAR END END AS d_tag,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.matching_rules') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.matching_rules') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.matching_rules')::VARCHAR END END AS top_matching_rules,
    CASE WHEN reason IS NULL THEN CASE json_type(_j, '$.tag') WHEN 'VARCHAR' THEN json_extract_string(_j, '$.tag') WHEN 'NULL' THEN NULL ELSE json_extract(_j, '$.tag')::VARCHAR END END AS top_tag
  FROM checked),
accepted AS (
  SELECT d_author_id AS author_id, d_created_at AS created_at, d_edit_history_tweet_ids AS edit_history_tweet_ids,
         d_geo AS geo, d_lang AS lang, d_source AS source,
         CASE WHEN d_text IS NULL OR d_text = '' OR regexp_matches(d_text, '[^\x{00}-\x{ff}]') THEN d_text
              ELSE coalesce(try(decode(unhex(array_to_string(list_transform(string_split(d_text, ''),
                   lambda c: lpad(to_hex(unicode(c)), 2, '0')), '')))), d_text) END AS text,
         coalesce(d_matching_rules, top_matching_rules) AS matching_rules, coalesce(d_tag, top_tag) AS tag,
         d_id AS id,
         try_strptime(d_created_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS event_ts,
         CAST(try_strptime(d_created_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS DATE) AS event_date,
         d_text AS raw_text, bus_partition, sequence_number, enqueued_time
  FROM parsed WHERE reason IS NULL)
