SELECT topic,
       CASE WHEN delay ISNULL THEN 'unreadable'
            WHEN delay < 0 THEN 'negative'
            WHEN delay = 0 THEN 'on_time'
            WHEN delay <= 30000 THEN 'within_30s'
            WHEN delay <= 60000 THEN 'within_60s'
            WHEN delay <= 3600000 THEN 'within_1h'
            ELSE 'over_1h' END AS delay_class,
       count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS event_share,
       min(delay) AS min_delay_ms, max(delay) AS max_delay_ms
FROM (SELECT topic, epoch_ms(producer_time) - epoch_ms(event_time) AS delay FROM archive)
GROUP BY topic, delay_class
