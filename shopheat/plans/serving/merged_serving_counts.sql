WITH cut_offs AS (
    SELECT topic, date_trunc('minute', min(broker_time)) AS cut_off FROM records GROUP BY ALL
),
counts AS (
    SELECT if(topic = 'user_browse', 'product', 'keyword') AS kind,
           coalesce(product_id, keyword) AS entry,
           count(*) FILTER (broker_time ISNULL AND (cut_off ISNULL OR event_time < cut_off)) AS batch_count,
           count(*) FILTER (broker_time NOTNULL AND event_time >= cut_off) AS live_count
    FROM (FROM archive UNION ALL FROM records) LEFT JOIN cut_offs USING (topic)
    WHERE event_time NOTNULL AND entry NOTNULL
    GROUP BY ALL
)
SELECT *, batch_count + live_count AS total_count,
       row_number() OVER (PARTITION BY kind ORDER BY total_count DESC, entry) AS rank
FROM counts
WHERE total_count > 0
