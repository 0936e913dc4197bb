WITH visits AS (
    SELECT user_id, product_id,
           min(event_time) FILTER (event_type = 'view') AS viewed,
           list(event_time) FILTER (event_type = 'click') AS clicks,
           list(event_time) FILTER (event_type = 'add_cart') AS carts,
           list(event_time) FILTER (event_type = 'purchase') AS purchases
    FROM browsed
    WHERE product_id NOTNULL AND user_id <> ''
    GROUP BY ALL
),
step_two AS (SELECT *, list_min([t FOR t IN clicks IF t >= viewed]) AS clicked FROM visits),
step_three AS (SELECT *, list_min([t FOR t IN carts IF t >= clicked]) AS carted FROM step_two),
step_four AS (SELECT *, list_min([t FOR t IN purchases IF t >= carted]) AS bought FROM step_three)
SELECT product_id, count(viewed) AS view_users, count(clicked) AS click_users,
       count(carted) AS cart_users, count(bought) AS purchase_users,
       purchase_users / view_users AS conversion_rate
FROM step_four
GROUP BY product_id
HAVING view_users > 0
