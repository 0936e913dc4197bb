WITH marked AS (
    SELECT *,
           lag(window_start) OVER (PARTITION BY product_id ORDER BY window_start)
               IS DISTINCT FROM window_start - INTERVAL 1 MINUTE AS opens
    FROM product_lists
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY window_start) AS streak
    FROM marked
)
SELECT product_id, min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       count(*) AS window_count, min(rank) AS best_rank, max(view_count) AS peak_count,
       count(*) FILTER (rank = 1) AS windows_at_top
FROM numbered
GROUP BY product_id, streak
