SELECT window_start, product_id,
       count(*) FILTER (origin = 'browse_topic') AS stream_count,
       count(*) FILTER (origin = 'event_log') AS batch_count,
       batch_count - stream_count AS correction
FROM (
    SELECT origin, window_start, product_id
    FROM live_windows WHERE origin = 'browse_topic' AND NOT is_lost
    UNION ALL
    SELECT origin, unnest(window_starts), product_id
    FROM log_lines WHERE topic = 'user_browse' AND event_time NOTNULL
)
GROUP BY window_start, product_id
HAVING stream_count <> batch_count
