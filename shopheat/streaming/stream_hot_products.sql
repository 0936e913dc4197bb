WITH browse AS (FROM live_windows WHERE origin = 'browse_topic')
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id, product_name, category)::INTEGER AS rank,
       window_start, window_end, product_id, product_name, category, count(*) AS view_count
FROM browse
WHERE window_start = (SELECT max(window_start) FROM browse)
GROUP BY window_start, window_end, product_id, product_name, category
QUALIFY rank <= 10
