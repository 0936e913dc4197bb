SELECT topic, partition_no, record_offset, user_id, product_id, product_name, category, event_type,
       keyword, platform, event_time, producer_time
FROM records
