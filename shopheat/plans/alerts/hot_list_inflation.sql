WITH used AS (SELECT *, event_time::DATE AS event_date FROM browsed WHERE product_id NOTNULL),
products AS (
    SELECT event_date, product_id, count(*) AS product_count,
           row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, product_id) AS day_rank
    FROM used
    GROUP BY event_date, product_id
)
SELECT event_date, product_id, user_id, count(*) AS user_events, product_count,
       user_events / product_count AS user_share, day_rank
FROM used JOIN products USING (event_date, product_id)
WHERE user_id <> ''
GROUP BY event_date, product_id, user_id, product_count, day_rank
HAVING user_events >= 10 AND 4 * user_events >= product_count
