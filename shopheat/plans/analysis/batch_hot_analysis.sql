WITH browse AS (FROM log_lines WHERE topic = 'user_browse'),
counts AS (
    SELECT 'hot_products' AS section, 10 AS size, product_id, product_name, category,
           count(*) AS event_count
    FROM browse GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'windowed_products' AS section, 20 AS size, window_start, product_id, product_name,
           count(*) AS event_count
    FROM (SELECT *, unnest(window_starts) AS window_start FROM browse WHERE event_time NOTNULL)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'hot_keywords' AS section, 10 AS size, keyword, count(*) AS event_count
    FROM log_lines WHERE topic = 'user_search' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'category_stats' AS section, category, count(*) AS event_count FROM browse GROUP BY ALL
)
SELECT section,
       row_number() OVER (
           PARTITION BY section
           ORDER BY event_count DESC, window_start DESC, product_id, product_name, category, keyword
       )::INTEGER AS rank,
       window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       product_id, product_name, category, keyword, event_count
FROM counts
QUALIFY size ISNULL OR rank <= size
