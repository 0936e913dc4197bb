WITH daily AS (
    SELECT event_time::DATE AS event_date, keyword, count(*) AS searches
    FROM searched WHERE keyword <> '' GROUP BY ALL
),
gains AS (
    SELECT today.event_date, today.keyword, today.searches AS search_count,
           coalesce(before.searches, 0) AS previous_count,
           search_count - previous_count AS gain,
           today.event_date = min(today.event_date) OVER (PARTITION BY today.keyword) AS is_new
    FROM daily AS today
    LEFT JOIN daily AS before
           ON before.keyword = today.keyword AND before.event_date = today.event_date - 1
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY gain DESC, keyword)::INTEGER AS rank,
       keyword, search_count, previous_count, gain, is_new,
       keyword IN (SELECT keyword FROM keyword_catalog) AS is_listed
FROM gains
WHERE gain > 0
QUALIFY rank <= 20
