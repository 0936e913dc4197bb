WITH counted AS (
    SELECT 'stream' AS side, window_start, product_id
    FROM live_windows WHERE topic = 'user_browse' AND NOT is_lost
    UNION ALL
    SELECT 'batch', unnest(window_starts), product_id
    FROM log_lines WHERE topic = 'user_browse' AND event_time NOTNULL
),
lists AS (
    SELECT side, window_start, product_id,
           row_number() OVER (PARTITION BY side, window_start ORDER BY count(*) DESC, product_id) AS rank
    FROM counted
    GROUP BY side, window_start, product_id
    QUALIFY rank <= 10
),
places AS (
    SELECT window_start,
           max(rank) FILTER (side = 'stream') AS stream_rank,
           max(rank) FILTER (side = 'batch') AS batch_rank
    FROM lists
    GROUP BY window_start, product_id
)
SELECT window_start,
       count(stream_rank) AS stream_listed,
       count(batch_rank) AS batch_listed,
       count(stream_rank + batch_rank) AS both_listed,
       count(*) FILTER (stream_rank = batch_rank) AS same_rank,
       same_rank = count(*) AS is_identical
FROM places
GROUP BY window_start
