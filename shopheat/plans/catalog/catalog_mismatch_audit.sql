WITH seen AS (
    SELECT product_id, product_name, category, count(*) AS event_count,
           count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS product_share
    FROM browse_events
    WHERE product_id NOTNULL
    GROUP BY product_id, product_name, category
)
SELECT seen.product_id, seen.product_name, seen.category,
       CASE WHEN listed.product_id ISNULL THEN 'unknown_product'
            ELSE concat_ws('_and_',
                           if(seen.product_name IS DISTINCT FROM listed.product_name, 'name', NULL),
                           if(seen.category IS DISTINCT FROM listed.category, 'category', NULL))
       END AS issue,
       event_count, product_share
FROM seen LEFT JOIN product_catalog AS listed USING (product_id)
WHERE issue <> ''
