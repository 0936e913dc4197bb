WITH losses AS (
    SELECT delay_seconds,
           len([start FOR start IN window_starts
                IF start + INTERVAL 5 MINUTE <= newest_before - to_seconds(delay_seconds)]) AS lost
    FROM (SELECT unnest([0, 10, 30, 60, 120, 300]) AS delay_seconds)
    LEFT JOIN live ON origin = 'browse_topic'
)
SELECT delay_seconds, count(lost) AS event_count,
       count(*) FILTER (lost BETWEEN 1 AND 4) AS partly_lost,
       count(*) FILTER (lost = 5) AS wholly_lost,
       coalesce(sum(lost), 0)::BIGINT AS lost_pairs,
       lost_pairs / nullif(5 * event_count, 0) AS lost_share
FROM losses
GROUP BY delay_seconds
