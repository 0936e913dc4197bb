SELECT category,
       row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS rank,
       count(*) AS total_views,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM browse_events
GROUP BY category
