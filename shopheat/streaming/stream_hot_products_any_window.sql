SELECT row_number() OVER (
           ORDER BY count(*) DESC, window_start DESC, product_id, product_name, category
       )::INTEGER AS rank,
       window_start, product_id, product_name, category, count(*) AS view_count
FROM live_windows
WHERE origin = 'browse_topic'
GROUP BY window_start, product_id, product_name, category
QUALIFY rank <= 10
