-- uses: timed_behavior, timed_orders
WITH entries AS (
    SELECT window_start, event_time, unnest(['action', 'product', 'category']) AS contest,
           unnest([action, product_id, category]) AS leader, 1 AS weight
    FROM timed_behavior WHERE complete
    UNION ALL
    SELECT window_start, event_time, unnest(['warehouse', 'product_units']),
           unnest([warehouse_id, product_id]), unnest([1, quantity])
    FROM timed_orders WHERE complete
)
SELECT window_start, contest, leader, sum(weight)::BIGINT AS score
FROM entries
GROUP BY window_start, contest, leader
QUALIFY row_number() OVER (PARTITION BY window_start, contest ORDER BY sum(weight) DESC, min(event_time), leader) = 1
