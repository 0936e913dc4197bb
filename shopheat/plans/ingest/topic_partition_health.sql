WITH spaced AS (
    SELECT *,
           record_offset - 1 - lag(record_offset) OVER (
               PARTITION BY topic, partition_no ORDER BY record_offset
           ) AS gap
    FROM records
)
SELECT topic, partition_no, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count,
       coalesce(sum(gap), 0)::BIGINT AS missing_records,
       coalesce(max(gap), 0) AS largest_gap,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS record_share
FROM spaced
GROUP BY topic, partition_no
