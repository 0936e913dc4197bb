WITH terms AS (
    SELECT event_time::DATE AS event_date,
           unnest(list_distinct(regexp_split_to_array(lower(keyword), '[\t-\r\x85\pZ]+'))) AS term
    FROM searched
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, term)::INTEGER AS rank,
       term, count(*) AS search_count
FROM terms
WHERE term <> ''
GROUP BY event_date, term
QUALIFY rank <= 100
