WITH closed AS (FROM live_windows WHERE origin = 'browse_topic' AND is_closed)
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id, product_name, category)::INTEGER AS rank,
       window_start, window_end, product_id, product_name, category, count(*) AS view_count
FROM closed
WHERE window_start = (SELECT max(window_start) FROM closed)
GROUP BY window_start, window_end, product_id, product_name, category
QUALIFY rank <= 10
