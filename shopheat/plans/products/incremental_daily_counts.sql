SELECT event_time::DATE AS event_date, product_id, count(*) AS view_count,
       count(*) FILTER (producer_time::DATE > event_time::DATE) AS late_count,
       max(coalesce(producer_time, event_time)::DATE) AS last_load_date
FROM browsed
GROUP BY ALL
