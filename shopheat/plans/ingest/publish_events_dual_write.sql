SELECT topic, user_id, product_id, product_name, category, event_type, keyword, platform,
       event_timestamp, producer_timestamp, count(*) AS topic_copies, count(*) AS log_copies
FROM archive
GROUP BY ALL
