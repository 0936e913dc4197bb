SELECT date_trunc('hour', event_time) AS hour_start, event_type,
       row_number() OVER (
           PARTITION BY hour_start, event_type ORDER BY count(*) DESC, product_id
       )::INTEGER AS rank,
       product_id, count(*) AS event_count
FROM browsed
WHERE product_id NOTNULL AND event_type IN ('view', 'click', 'add_cart', 'purchase')
GROUP BY hour_start, event_type, product_id
QUALIFY rank <= 10
