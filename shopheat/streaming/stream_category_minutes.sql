SELECT date_trunc('minute', event_time) AS minute_start,
       listed.product_id IS NOT NULL AS in_catalog, listed.category,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'add_cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM live LEFT JOIN product_catalog AS listed USING (product_id)
WHERE origin = 'browse_topic'
GROUP BY ALL
