WITH counts AS (
    SELECT window_start, is_closed, keyword, count(*) AS searches
    FROM live_windows WHERE origin = 'search_topic' AND keyword <> '' GROUP BY ALL
)
SELECT later.window_start, later.keyword, later.searches AS search_count,
       coalesce(earlier.searches, 0) AS previous_count
FROM counts AS later
LEFT JOIN counts AS earlier
       ON earlier.keyword = later.keyword
      AND earlier.window_start = later.window_start - INTERVAL 5 MINUTE
WHERE later.is_closed AND search_count >= 5 AND search_count >= 3 * previous_count
