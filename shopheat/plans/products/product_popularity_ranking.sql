SELECT row_number() OVER ranking AS rank, product_id, product_name, category, view_count,
       view_count / sum(view_count) OVER () AS view_share,
       sum(view_count) OVER ranking / sum(view_count) OVER () AS cumulative_share
FROM (SELECT product_id, product_name, category, count(*) AS view_count FROM browse_events GROUP BY ALL)
WINDOW ranking AS (ORDER BY view_count DESC, product_id, product_name, category)
