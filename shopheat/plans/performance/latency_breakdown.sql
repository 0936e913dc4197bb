WITH timed AS (
    SELECT topic, date_trunc('minute', broker_time) AS minute_start,
           (epoch_us(broker_time) - epoch_us(producer_time)) / 1000 AS transport,
           ((batch_id + 1) * 10000000 - epoch_us(broker_time)) / 1000 AS wait,
           ((batch_id + 1) * 10000 - epoch_ms(producer_time))::DOUBLE AS latency
    FROM records
    WHERE producer_time NOTNULL
),
minutes AS (
    SELECT topic, minute_start,
           count(*) FILTER (latency > 0) AS measured_count,
           count(*) FILTER (latency <= 0) AS nonpositive_count,
           avg(transport) FILTER (latency > 0) AS avg_transport_ms,
           avg(wait) FILTER (latency > 0) AS avg_wait_ms,
           list(latency ORDER BY latency) FILTER (latency > 0) AS latencies
    FROM timed
    GROUP BY ALL
)
SELECT * EXCLUDE (latencies),
       latencies[(50 * measured_count + 99) // 100] AS p50_latency_ms,
       latencies[(95 * measured_count + 99) // 100] AS p95_latency_ms,
       latencies[(99 * measured_count + 99) // 100] AS p99_latency_ms
FROM minutes
