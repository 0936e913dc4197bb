WITH counts AS (
    SELECT 'product' AS kind, count(*) AS n FROM browse_events WHERE product_id NOTNULL GROUP BY product_id
    UNION ALL
    SELECT 'keyword', count(*) FROM search_events WHERE keyword NOTNULL GROUP BY keyword
),
points AS (
    SELECT kind, ln(n) AS y, ln(row_number() OVER (PARTITION BY kind ORDER BY n DESC)) AS x FROM counts
)
SELECT kind, count(y) AS entry_count,
       CASE WHEN entry_count > 1 THEN if(min(y) = max(y), 0, -regr_slope(y, x)) END AS exponent,
       CASE WHEN entry_count > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT unnest(['product', 'keyword']) AS kind) LEFT JOIN points USING (kind)
GROUP BY kind
