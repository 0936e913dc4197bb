SELECT window_start, window_end, product_id, count(*) AS view_count, max(event_time) AS last_event_time
FROM live_windows
WHERE origin = 'browse_topic'
GROUP BY ALL
