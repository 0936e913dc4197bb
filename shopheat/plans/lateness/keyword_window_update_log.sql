SELECT batch_id, window_start, keyword, count(*) AS added_count,
       (sum(count(*)) OVER (PARTITION BY window_start, keyword ORDER BY batch_id))::BIGINT AS search_count
FROM live_windows
WHERE origin = 'search_topic' AND NOT is_lost
GROUP BY batch_id, window_start, keyword
