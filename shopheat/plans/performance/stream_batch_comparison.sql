WITH runs AS (
    SELECT run_id, if(origin = 'metrics_log', body, NULL) AS line,
           if(origin = 'batch_reports', body, NULL) AS report
    FROM messages
    WHERE origin IN ('metrics_log', 'batch_reports')
)
SELECT run_id, 'latency_sec' AS metric,
       avg(try_cast(line ->> 'avg_latency_ms' AS DOUBLE)) / 1000 AS stream_value,
       max(try_cast(report ->> 'total_time_sec' AS DOUBLE)) AS batch_value
FROM runs GROUP BY run_id
UNION ALL
SELECT run_id, 'throughput_per_sec',
       avg(try_cast(line ->> 'throughput' AS DOUBLE)),
       max(try_cast(report ->> 'throughput_per_sec' AS DOUBLE))
FROM runs GROUP BY run_id
