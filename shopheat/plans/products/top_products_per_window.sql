SELECT window_start, window_end,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, product_id, product_name, category
       )::INTEGER AS rank,
       product_id, product_name, category, count(*) AS view_count
FROM browsed_windows
GROUP BY window_start, window_end, product_id, product_name, category
QUALIFY rank <= 10
