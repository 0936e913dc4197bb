SELECT event_date, category,
       row_number() OVER (
           PARTITION BY event_date, category ORDER BY view_count DESC, product_id
       )::INTEGER AS rank,
       product_id, product_name, view_count,
       view_count / sum(view_count) OVER (PARTITION BY event_date, category) AS category_share
FROM (
    SELECT event_time::DATE AS event_date, listed.category, product_id, listed.product_name,
           count(*) AS view_count
    FROM browsed JOIN product_catalog AS listed USING (product_id)
    GROUP BY ALL
)
QUALIFY rank <= 10
