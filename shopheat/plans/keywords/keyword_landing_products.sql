WITH steps AS (
    SELECT user_id, product_id,
           lag(keyword) OVER path AS keyword,
           event_time <= lag(event_time) OVER path + INTERVAL 5 MINUTE AS is_recent
    FROM archive
    WHERE event_time NOTNULL AND user_id <> '' AND coalesce(keyword, product_id) <> ''
    WINDOW path AS (PARTITION BY user_id ORDER BY event_time, keyword, product_id)
)
SELECT keyword,
       row_number() OVER (
           PARTITION BY keyword ORDER BY count(DISTINCT user_id) DESC, product_id
       )::INTEGER AS rank,
       product_id,
       count(DISTINCT user_id) AS user_count
FROM steps
WHERE keyword NOTNULL AND product_id NOTNULL AND is_recent
GROUP BY keyword, product_id
QUALIFY rank <= 3
