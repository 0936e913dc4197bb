WITH peaks AS (
    SELECT product_id, window_start AS peak_window_start, count(*) AS peak_count
    FROM browsed_windows
    GROUP BY product_id, window_start
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, window_start DESC) = 1
)
SELECT peaks.*, view_count, peak_count / view_count AS peak_share
FROM peaks
JOIN (SELECT product_id, count(*) AS view_count FROM browsed GROUP BY ALL) USING (product_id)
