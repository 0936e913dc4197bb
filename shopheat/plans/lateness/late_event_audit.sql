SELECT partition_no, record_offset, batch_id, event_time,
       newest_before - INTERVAL 30 SECOND AS watermark, count(*)::INTEGER AS windows_lost
FROM live_windows
WHERE origin = 'browse_topic' AND is_lost
GROUP BY ALL
