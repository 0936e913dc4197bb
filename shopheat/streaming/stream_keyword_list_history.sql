SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::INTEGER AS rank,
       keyword, count(*) AS search_count
FROM live_windows
WHERE origin = 'search_topic' AND is_closed
GROUP BY window_start, window_end, keyword
QUALIFY rank <= 10
