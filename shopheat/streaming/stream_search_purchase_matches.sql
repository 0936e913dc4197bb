SELECT asked.partition_no AS search_partition, asked.record_offset AS search_offset,
       bought.partition_no AS browse_partition, bought.record_offset AS browse_offset,
       user_id, asked.keyword, bought.product_id,
       epoch_ms(bought.event_time) - epoch_ms(asked.event_time) AS lag_ms
FROM live AS asked JOIN live AS bought USING (user_id)
WHERE asked.origin = 'search_topic' AND bought.event_type = 'purchase'
  AND user_id <> '' AND lag_ms BETWEEN 0 AND 600000
