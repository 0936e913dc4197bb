SELECT product_id, count(*) AS view_count, max(event_time) AS last_event_time
FROM (
    SELECT DISTINCT user_id, product_id, product_name, category, event_type, event_time,
           producer_timestamp
    FROM live
    WHERE origin = 'browse_topic'
)
GROUP BY product_id
