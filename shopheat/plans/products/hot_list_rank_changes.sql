WITH before AS (
    SELECT window_start + INTERVAL 1 MINUTE AS window_start, product_id, rank AS previous_rank
    FROM product_lists
)
SELECT window_start, product_id, rank, previous_rank,
       CASE WHEN previous_rank ISNULL THEN 'entered'
            WHEN rank ISNULL THEN 'left'
            WHEN rank < previous_rank THEN 'up'
            ELSE 'down' END AS movement
FROM product_lists FULL JOIN before USING (window_start, product_id)
WHERE rank IS DISTINCT FROM previous_rank
  AND window_start IN (SELECT window_start FROM product_lists)
