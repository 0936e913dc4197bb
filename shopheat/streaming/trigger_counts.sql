WITH delivered AS (
    SELECT * REPLACE (greatest(batch_id, (
               SELECT min(batch_id) FROM (
                   SELECT DISTINCT batch_id FROM records WHERE origin = 'browse_topic'
                   ORDER BY batch_id DESC LIMIT 13
               )
           )) AS batch_id)
    FROM records WHERE origin = 'browse_topic'
),
triggers AS (
    SELECT *, lag(watermark) OVER (ORDER BY batch_id) AS watermark_before
    FROM (
        SELECT batch_id, count(*) AS record_count,
               max(max(event_time)) OVER (ORDER BY batch_id) - INTERVAL 30 SECOND AS watermark
        FROM delivered GROUP BY batch_id
    )
),
changes AS (
    SELECT DISTINCT batch_id, window_start + INTERVAL 5 MINUTE AS window_end,
           product_id, product_name, category
    FROM (SELECT *, unnest(window_starts) AS window_start FROM delivered WHERE event_time NOTNULL)
    JOIN triggers USING (batch_id)
    WHERE coalesce(window_end > watermark_before, true)
),
stored AS (
    SELECT window_end, min(batch_id) AS since
    FROM changes GROUP BY window_end, product_id, product_name, category
)
SELECT batch_id, record_count, watermark,
       (SELECT count(*) FROM changes WHERE changes.batch_id = triggers.batch_id) AS changed_groups,
       (SELECT count(*) FROM stored WHERE since <= batch_id) AS stored_groups,
       (SELECT count(*) FROM stored WHERE since <= batch_id AND coalesce(window_end > watermark, true))
           AS open_groups
FROM triggers
