SELECT platform,
       row_number() OVER (PARTITION BY platform ORDER BY search_count DESC, keyword)::INTEGER AS rank,
       keyword, search_count,
       (sum(search_count) OVER (PARTITION BY keyword))::BIGINT AS overall_count,
       search_count / sum(search_count) OVER (PARTITION BY platform) AS search_share,
       search_share / (overall_count / sum(search_count) OVER ()) AS lift
FROM (SELECT platform, keyword, count(*) AS search_count FROM search_events GROUP BY ALL)
QUALIFY rank <= 10
