WITH RECURSIVE searches AS (
    SELECT user_id, keyword, event_time,
           lead(keyword) OVER by_time AS next_keyword, lead(event_time) OVER by_time AS next_time
    FROM searched
    WHERE user_id <> '' AND keyword <> ''
    WINDOW by_time AS (PARTITION BY user_id ORDER BY event_time, keyword)
),
links AS (
    SELECT keyword AS one, next_keyword AS other
    FROM searches
    WHERE next_keyword <> keyword AND next_time <= event_time + INTERVAL 30 SECOND
    GROUP BY one, other
    HAVING count(DISTINCT user_id) >= 2
    QUALIFY row_number() OVER (PARTITION BY one ORDER BY count(DISTINCT user_id) DESC, other) = 1
),
counts AS (SELECT keyword, count(*) AS search_count FROM searches GROUP BY ALL),
connected (keyword, member) AS (
    SELECT keyword, keyword FROM counts
    UNION
    SELECT keyword, other
    FROM connected JOIN (FROM links UNION SELECT other, one FROM links) ON one = member
)
SELECT own.keyword, own.search_count,
       first(member ORDER BY fellow.search_count DESC, member) AS group_keyword,
       count(*) AS group_size, sum(fellow.search_count)::BIGINT AS group_searches
FROM connected
JOIN counts AS own ON own.keyword = connected.keyword
JOIN counts AS fellow ON fellow.keyword = member
GROUP BY ALL
