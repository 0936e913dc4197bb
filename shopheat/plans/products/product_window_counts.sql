SELECT window_start, window_end, product_id, product_name, count(*) AS view_count
FROM browsed_windows
GROUP BY ALL
