SELECT window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::INTEGER AS rank,
       keyword,
       count(*) AS search_count
FROM (SELECT keyword, unnest(window_starts) AS window_start FROM searched)
GROUP BY window_start, keyword
QUALIFY rank <= 10
