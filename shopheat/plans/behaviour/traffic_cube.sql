SELECT grouping(hour_start, category, event_type)::INTEGER AS rolled_up,
       hour_start, category, event_type,
       count(*) AS event_count, count(DISTINCT nullif(user_id, '')) AS user_count
FROM (SELECT *, date_trunc('hour', event_time) AS hour_start FROM browsed)
GROUP BY CUBE (hour_start, category, event_type)
HAVING event_count > 0
