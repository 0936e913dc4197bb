WITH used AS (FROM browsed WHERE category NOTNULL),
slots AS (
    SELECT category, time_bucket(INTERVAL 5 MINUTE, event_time) + to_minutes(5 * ahead) AS slot_start,
           count(*) FILTER (ahead = 0) AS event_count, count(*) FILTER (ahead > 0) AS before
    FROM (SELECT *, unnest(range(13)) AS ahead FROM used)
    GROUP BY ALL
)
SELECT category, slot_start, event_count, before / 12 AS expected_count,
       if(event_count > expected_count, 'spike', 'drop') AS direction
FROM slots
WHERE slot_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM used)
  AND before >= 12
  AND (12 * event_count - before) * (12 * event_count - before) > 16 * 12 * before
