WITH found AS (
    SELECT product_id,
           last(product_name ORDER BY event_time, product_name) FILTER (product_name <> '') AS new_name,
           last(category ORDER BY event_time, category) FILTER (category <> '') AS new_category
    FROM browsed
    WHERE product_id NOTNULL
    GROUP BY ALL
)
SELECT product_id,
       coalesce(new_name, listed.product_name) AS product_name,
       coalesce(new_category, listed.category) AS category,
       coalesce(listed.weight, 1) AS weight,
       CASE WHEN listed.product_id ISNULL THEN 'inserted'
            WHEN new_name NOTNULL AND new_name IS DISTINCT FROM listed.product_name THEN 'updated'
            WHEN new_category NOTNULL AND new_category IS DISTINCT FROM listed.category THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM product_catalog AS listed FULL JOIN found USING (product_id)
