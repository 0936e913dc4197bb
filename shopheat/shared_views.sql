-- Decoded forms of the tables, for the SQL definitions of the jobs. DuckDB sorts nulls last.
WITH messages AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS body
    FROM (
        SELECT 'browse_topic' AS origin, *, try(decode(payload)) AS text FROM browse_topic
        UNION ALL BY NAME
        SELECT 'search_topic' AS origin, *, try(decode(payload)) AS text FROM search_topic
        UNION ALL BY NAME
        SELECT 'event_log' AS origin, line_id, line_text AS text FROM event_log
        UNION ALL BY NAME
        SELECT 'metrics_log' AS origin, line_id, run_id, line_text AS text FROM metrics_log
        UNION ALL BY NAME
        SELECT 'batch_reports' AS origin, run_id, report_json AS text FROM batch_reports
    )
),
all_events AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(
               event_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
           ) THEN try_cast(event_timestamp AS TIMESTAMP) END AS event_time,
           CASE WHEN regexp_full_match(
               producer_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
           ) THEN try_cast(producer_timestamp AS TIMESTAMP) END AS producer_time,
           [date_trunc('minute', event_time) - to_minutes(back) FOR back IN range(5)] AS window_starts,
           floor(epoch(broker_time) / 10)::BIGINT AS batch_id
    FROM (
        SELECT 'browse_events' AS origin, 'user_browse' AS topic, * FROM browse_events
        UNION ALL BY NAME
        SELECT 'search_events' AS origin, 'user_search' AS topic, * FROM search_events
        UNION ALL BY NAME
        SELECT origin, partition_no, record_offset, broker_time, payload, line_id, text,
               body IS NOT NULL AS is_object,
               CASE origin WHEN 'browse_topic' THEN 'user_browse'
                           WHEN 'search_topic' THEN 'user_search'
                           ELSE body ->> 'topic' END AS topic,
               body ->> 'user_id' AS user_id,
               if(origin <> 'search_topic', body ->> 'product_id', NULL) AS product_id,
               if(origin <> 'search_topic', body ->> 'product_name', NULL) AS product_name,
               if(origin <> 'search_topic', body ->> 'category', NULL) AS category,
               if(origin <> 'search_topic', body ->> 'event_type', NULL) AS event_type,
               if(origin <> 'browse_topic', body ->> 'keyword', NULL) AS keyword,
               if(origin <> 'browse_topic', body ->> 'platform', NULL) AS platform,
               body ->> 'timestamp' AS event_timestamp,
               body ->> 'producer_timestamp' AS producer_timestamp
        FROM messages
    )
),
-- Every row of the archive, of the topics and of the log.
archive AS NOT MATERIALIZED (FROM all_events WHERE origin IN ('browse_events', 'search_events')),
records AS NOT MATERIALIZED (FROM all_events WHERE origin IN ('browse_topic', 'search_topic')),
log_lines AS NOT MATERIALIZED (FROM all_events WHERE origin = 'event_log'),
-- Events with a readable time. A live event knows the newest event time of all earlier batches.
browsed AS NOT MATERIALIZED (FROM all_events WHERE origin = 'browse_events' AND event_time NOTNULL),
searched AS NOT MATERIALIZED (FROM all_events WHERE origin = 'search_events' AND event_time NOTNULL),
live AS NOT MATERIALIZED (
    SELECT *,
           max(event_time) OVER (
               PARTITION BY origin ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before,
           max(event_time) OVER (PARTITION BY origin) AS newest
    FROM records
    WHERE event_time NOTNULL
),
-- One row per event and five-minute window.
browsed_windows AS NOT MATERIALIZED (
    SELECT *, window_start + INTERVAL 5 MINUTE AS window_end
    FROM (SELECT *, unnest(window_starts) AS window_start FROM browsed)
),
live_windows AS NOT MATERIALIZED (
    SELECT *,
           window_start + INTERVAL 5 MINUTE AS window_end,
           window_end <= newest - INTERVAL 30 SECOND AS is_closed,
           coalesce(window_end <= newest_before - INTERVAL 30 SECOND, false) AS is_lost
    FROM (SELECT *, unnest(window_starts) AS window_start FROM live)
),
-- The top 10 product ids of every window of the archive.
product_lists AS NOT MATERIALIZED (
    SELECT window_start, product_id, count(*) AS view_count,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INTEGER AS rank
    FROM browsed_windows
    WHERE product_id NOTNULL
    GROUP BY window_start, product_id
    QUALIFY rank <= 10
)
