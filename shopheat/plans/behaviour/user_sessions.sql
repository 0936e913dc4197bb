WITH marked AS (
    SELECT *,
           coalesce(
               event_time >= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                             + INTERVAL 30 MINUTE,
               true
           ) AS opens
    FROM archive
    WHERE event_time NOTNULL AND user_id <> ''
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) FILTER (topic = 'user_browse') AS browse_count,
       count(*) FILTER (topic = 'user_search') AS search_count,
       count(DISTINCT product_id) AS product_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered
GROUP BY user_id, session_no
