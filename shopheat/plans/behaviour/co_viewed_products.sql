WITH items AS (
    SELECT user_id, event_time::DATE AS event_date, product_id
    FROM browsed
    WHERE product_id NOTNULL AND user_id <> ''
    GROUP BY user_id, event_date, product_id
    QUALIFY count(*) OVER (PARTITION BY user_id, event_date) <= 100
)
SELECT one.product_id,
       row_number() OVER (
           PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id
       )::INTEGER AS rank,
       other.product_id AS related_product_id, count(*) AS basket_count
FROM items AS one JOIN items AS other USING (user_id, event_date)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id
HAVING basket_count >= 2
QUALIFY rank <= 5
