WITH views AS (
    SELECT user_id, product_id, min(event_time) AS viewed_at FROM behavior_events
    WHERE action = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
carts AS (
    SELECT *, (SELECT min(event_time) FROM behavior_events AS b
               WHERE b.action = 'add_to_cart' AND b.user_id = views.user_id AND b.product_id = views.product_id
                 AND b.event_time >= viewed_at) AS carted_at
    FROM views
),
stages AS (
    SELECT *, EXISTS (SELECT 1 FROM order_events AS o
                      WHERE o.status = 'placed' AND o.user_id = carts.user_id AND o.product_id = carts.product_id
                        AND o.event_time >= carted_at) AS bought
    FROM carts
)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters, count(*) FILTER (bought) AS buyers,
       buyers / viewers AS conversion_rate
FROM stages
GROUP BY product_id
