WITH entries AS (
    SELECT 'product' AS kind, listed.product_id AS entry, weight,
           count(seen.product_id) AS observed_count
    FROM product_catalog AS listed LEFT JOIN browse_events AS seen USING (product_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'keyword', listed.keyword, weight, count(seen.keyword)
    FROM keyword_catalog AS listed LEFT JOIN search_events AS seen USING (keyword)
    GROUP BY ALL
)
SELECT *,
       sum(observed_count) OVER same_kind * weight / sum(weight) OVER same_kind AS expected_count,
       observed_count / nullif(expected_count, 0) AS lift
FROM entries
WHERE weight > 0
WINDOW same_kind AS (PARTITION BY kind)
