WITH periods AS (
    SELECT horizon_hours, product_id,
           date_trunc('hour', event_time) + to_hours(unnest(range(1, horizon_hours + 1))) AS as_of
    FROM (SELECT *, unnest([1, 6, 24]) AS horizon_hours FROM browsed WHERE product_id NOTNULL)
)
SELECT horizon_hours, as_of,
       row_number() OVER (
           PARTITION BY horizon_hours, as_of ORDER BY count(*) DESC, product_id
       )::INTEGER AS rank,
       product_id, count(*) AS view_count,
       count(*) / sum(count(*)) OVER (PARTITION BY horizon_hours, as_of) AS view_share
FROM periods
GROUP BY horizon_hours, as_of, product_id
QUALIFY rank <= 10
