SELECT line_id,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN coalesce(topic, '') NOT IN ('user_browse', 'user_search') THEN 'unknown_topic'
            WHEN event_time ISNULL THEN 'bad_event_time'
            WHEN coalesce(if(topic = 'user_browse', product_id, keyword), '') = '' THEN 'missing_key'
       END AS reason,
       text AS line_text
FROM log_lines
WHERE regexp_matches(text, '[^\t-\r\x85\pZ]') AND reason NOTNULL
