WITH counts AS (
    SELECT window_start, product_id, count(*) AS views
    FROM browsed_windows WHERE product_id NOTNULL GROUP BY ALL
)
SELECT later.window_start, later.product_id, later.views AS view_count,
       coalesce(earlier.views, 0) AS previous_count, later.views / earlier.views AS surge_ratio
FROM counts AS later
LEFT JOIN counts AS earlier
       ON earlier.product_id = later.product_id
      AND earlier.window_start = later.window_start - INTERVAL 5 MINUTE
WHERE view_count >= 10 AND view_count >= 3 * previous_count
