WITH browse AS (FROM live WHERE origin = 'browse_topic'),
shown AS (
    SELECT batch_id,
           date_trunc('minute', greatest(max(event_time), max(newest_before))) AS window_start
    FROM browse
    GROUP BY batch_id
)
SELECT shown.batch_id,
       row_number() OVER (
           PARTITION BY shown.batch_id ORDER BY count(*) DESC, product_id, product_name, category
       )::INTEGER AS rank,
       window_start, product_id, product_name, category, count(*) AS view_count
FROM shown JOIN browse ON browse.batch_id <= shown.batch_id AND event_time >= window_start
GROUP BY shown.batch_id, window_start, product_id, product_name, category
QUALIFY rank <= 10
