SELECT topic, partition_no,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN event_time ISNULL THEN 'bad_event_time'
            ELSE 'archived' END AS status,
       event_time::DATE AS event_date, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM records
GROUP BY ALL
