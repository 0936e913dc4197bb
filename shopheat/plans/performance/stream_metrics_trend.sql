WITH batches AS (
    SELECT run_id, try_cast(body ->> 'batch_id' AS BIGINT) AS batch_id,
           count(*) AS times_written, arg_max(body, line_id) AS line
    FROM messages
    WHERE origin = 'metrics_log' AND batch_id NOTNULL
    GROUP BY ALL
)
SELECT run_id, batch_id, row_number() OVER in_run AS sequence_no, times_written,
       try_cast(line ->> 'record_count' AS BIGINT) AS record_count,
       (sum(coalesce(record_count, 0)) OVER in_run)::BIGINT AS records_so_far,
       try_cast(line ->> 'avg_latency_ms' AS DOUBLE) AS avg_latency_ms,
       try_cast(line ->> 'p95_latency_ms' AS DOUBLE) AS p95_latency_ms,
       try_cast(line ->> 'p99_latency_ms' AS DOUBLE) AS p99_latency_ms,
       try_cast(line ->> 'throughput' AS BIGINT) AS throughput
FROM batches
WINDOW in_run AS (PARTITION BY run_id ORDER BY batch_id)
