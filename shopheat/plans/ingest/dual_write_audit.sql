SELECT topic, user_id,
       if(topic = 'user_browse', copies.product_id, NULL) AS product_id,
       if(topic = 'user_browse', copies.product_name, NULL) AS product_name,
       if(topic = 'user_browse', copies.category, NULL) AS category,
       if(topic = 'user_browse', copies.event_type, NULL) AS event_type,
       if(topic = 'user_search', copies.keyword, NULL) AS keyword,
       if(topic = 'user_search', copies.platform, NULL) AS platform,
       event_timestamp, producer_timestamp,
       count(*) FILTER (origin <> 'event_log') AS topic_copies,
       count(*) FILTER (origin = 'event_log') AS log_copies
FROM (FROM records UNION ALL FROM log_lines) AS copies
WHERE is_object AND topic IN ('user_browse', 'user_search')
GROUP BY ALL
HAVING topic_copies <> log_copies
