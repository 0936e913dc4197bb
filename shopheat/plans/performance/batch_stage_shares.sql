WITH stages AS (
    SELECT run_id, body, unnest(range(5)) AS stage_no,
           unnest(['load', 'hot_products', 'windowed_products', 'hot_keywords', 'category_stats']) AS stage
    FROM messages
    WHERE origin = 'batch_reports' AND body NOTNULL
)
SELECT run_id, stage,
       try_cast(body ->> (stage || '_time_sec') AS DOUBLE) AS stage_seconds,
       100 * stage_seconds / nullif(try_cast(body ->> 'total_time_sec' AS DOUBLE), 0) AS share_pct,
       stage_seconds NOTNULL
           AND row_number() OVER (PARTITION BY run_id ORDER BY stage_seconds DESC, stage_no) = 1
           AS is_bottleneck
FROM stages
