SELECT window_start, window_end, keyword, platform, count(*) AS search_count,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start, keyword) AS platform_share
FROM live_windows
WHERE origin = 'search_topic'
GROUP BY window_start, window_end, keyword, platform
