SELECT line_id, topic, event_time::DATE AS event_date, user_id, product_id, product_name, category,
       event_type, keyword, platform, event_time, producer_time
FROM log_lines
WHERE topic IN ('user_browse', 'user_search')
