SELECT window_start, window_end,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, product_id
       )::INTEGER AS rank,
       product_id, count(DISTINCT user_id) AS user_count
FROM browsed_windows
WHERE product_id NOTNULL AND user_id <> ''
GROUP BY window_start, window_end, product_id
QUALIFY rank <= 10
