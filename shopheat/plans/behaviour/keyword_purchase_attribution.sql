WITH searches AS (FROM searched WHERE user_id <> '' AND keyword <> ''),
credits AS (
    SELECT keyword, product_id, count(*) AS purchases
    FROM (
        SELECT product_id, (
                   SELECT first(earlier.keyword ORDER BY earlier.event_time DESC, earlier.keyword)
                   FROM searches AS earlier
                   WHERE earlier.user_id = purchase.user_id
                     AND earlier.event_time
                         BETWEEN purchase.event_time - INTERVAL 30 MINUTE AND purchase.event_time
               ) AS keyword
        FROM browsed AS purchase
        WHERE event_type = 'purchase'
    )
    GROUP BY ALL
)
SELECT keyword, search_count, coalesce(sum(purchases), 0)::BIGINT AS purchase_count,
       purchase_count / search_count AS purchases_per_search,
       first(product_id ORDER BY purchases DESC, product_id) FILTER (product_id NOTNULL) AS top_product_id
FROM (SELECT keyword, count(*) AS search_count FROM searches GROUP BY ALL)
LEFT JOIN credits USING (keyword)
GROUP BY keyword, search_count
