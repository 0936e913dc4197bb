SELECT product_id,
       sum(pow(0.5, (epoch_ms(as_of) - epoch_ms(event_time)) / 3600000)) AS hot_score,
       count(*) AS view_count, max(event_time) AS last_event_time, as_of
FROM (SELECT *, max(event_time) OVER () AS as_of FROM browsed WHERE product_id NOTNULL)
GROUP BY product_id, as_of
