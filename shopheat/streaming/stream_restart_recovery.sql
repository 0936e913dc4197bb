WITH first_delivery AS (
    SELECT max(broker_time) AS last_arrival, max(event_time) - INTERVAL 30 SECOND AS watermark
    FROM records
    WHERE origin = 'browse_topic'
      AND 2 * epoch_us(broker_time)
          <= (SELECT epoch_us(min(broker_time)) + epoch_us(max(broker_time)) FROM browse_topic)
)
SELECT window_start, window_end, product_id, product_name, category, count(*) AS view_count
FROM live_windows
WHERE origin = 'browse_topic'
  AND (broker_time <= (SELECT last_arrival FROM first_delivery)
       OR coalesce(window_end > (SELECT watermark FROM first_delivery), true))
GROUP BY ALL
