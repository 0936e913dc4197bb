WITH assumed (aspect, value, assumed_share) AS (
    VALUES ('topic', 'user_browse', 0.7), ('topic', 'user_search', 0.3),
           ('event_type', 'view', 0.5), ('event_type', 'click', 0.3),
           ('event_type', 'add_cart', 0.15), ('event_type', 'purchase', 0.05),
           ('event_type', 'other', 0),
           ('platform', 'mobile', 1 / 3), ('platform', 'pc', 1 / 3), ('platform', 'tablet', 1 / 3),
           ('platform', 'other', 0),
           ('sending', 'prompt', 0.9), ('sending', 'late', 0.1)
),
observed (aspect, value) AS (
    SELECT 'topic', topic FROM archive
    UNION ALL
    SELECT 'event_type', if(event_type IN ('view', 'click', 'add_cart', 'purchase'), event_type, 'other')
    FROM browse_events
    UNION ALL
    SELECT 'platform', if(platform IN ('mobile', 'pc', 'tablet'), platform, 'other') FROM search_events
    UNION ALL
    SELECT 'sending', if(producer_time >= event_time + INTERVAL 10 SECOND, 'late', 'prompt')
    FROM archive WHERE event_time NOTNULL AND producer_time NOTNULL
)
SELECT assumed.aspect, assumed.value,
       count(observed.value) AS event_count,
       event_count / nullif(sum(event_count) OVER (PARTITION BY assumed.aspect), 0) AS observed_share,
       assumed_share
FROM assumed LEFT JOIN observed ON assumed.aspect = observed.aspect AND assumed.value = observed.value
GROUP BY assumed.aspect, assumed.value, assumed_share
