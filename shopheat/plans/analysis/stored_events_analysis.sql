WITH stored AS (
    SELECT 'log' AS source, * FROM log_lines
    UNION ALL
    SELECT 'archive', * FROM records WHERE event_time NOTNULL
),
scoped AS (
    SELECT NULL::DATE AS event_date, * FROM stored
    UNION ALL
    SELECT event_time::DATE, * FROM stored WHERE event_time NOTNULL
),
browse AS (FROM scoped WHERE topic = 'user_browse'),
counts AS (
    SELECT source, event_date, 'hot_products' AS section, 10 AS size,
           product_id, product_name, category, count(*) AS event_count
    FROM browse GROUP BY ALL
    UNION ALL BY NAME
    SELECT source, event_date, 'windowed_products' AS section, 20 AS size,
           window_start, product_id, product_name, count(*) AS event_count
    FROM (SELECT *, unnest(window_starts) AS window_start FROM browse WHERE event_time NOTNULL)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT source, event_date, 'hot_keywords' AS section, 10 AS size, keyword, count(*) AS event_count
    FROM scoped WHERE topic = 'user_search' GROUP BY ALL
    UNION ALL BY NAME
    SELECT source, event_date, 'category_stats' AS section, category, count(*) AS event_count
    FROM browse GROUP BY ALL
)
SELECT source, event_date, section,
       row_number() OVER (
           PARTITION BY source, event_date, section
           ORDER BY event_count DESC, window_start DESC, product_id, product_name, category, keyword
       )::INTEGER AS rank,
       window_start, product_id, product_name, category, keyword, event_count
FROM counts
QUALIFY size ISNULL OR rank <= size
