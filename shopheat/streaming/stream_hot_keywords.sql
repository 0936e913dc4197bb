WITH searches AS (FROM live_windows WHERE origin = 'search_topic')
SELECT row_number() OVER (ORDER BY count(*) DESC, keyword)::INTEGER AS rank,
       window_start, window_end, keyword, count(*) AS search_count
FROM searches
WHERE window_start = (SELECT max(window_start) FROM searches)
GROUP BY window_start, window_end, keyword
QUALIFY rank <= 10
