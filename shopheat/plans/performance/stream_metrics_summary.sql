SELECT run_id, count(*) AS line_count,
       avg(try_cast(body ->> 'avg_latency_ms' AS DOUBLE)) AS mean_avg_latency_ms,
       avg(try_cast(body ->> 'p95_latency_ms' AS DOUBLE)) AS mean_p95_latency_ms,
       avg(try_cast(body ->> 'p99_latency_ms' AS DOUBLE)) AS mean_p99_latency_ms,
       avg(try_cast(body ->> 'throughput' AS DOUBLE)) AS mean_throughput
FROM messages
WHERE origin = 'metrics_log' AND body NOTNULL
GROUP BY run_id
