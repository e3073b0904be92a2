-- uses: timed_behavior, timed_orders
WITH axis AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 SECONDS)) AS window_start
    FROM (SELECT window_start FROM timed_behavior UNION SELECT window_start FROM timed_orders) AS active
    GROUP BY timezone('UTC', active.window_start)::DATE
),
counts AS (
    SELECT window_start, contest, coalesce(item, 'unknown') AS item, count(*) AS n, min(event_time) AS seen
    FROM (SELECT *, unnest([1, 2, 3]) AS contest, unnest([action, product_id, category]) AS item FROM timed_behavior)
    GROUP BY 1, 2, 3
),
traffic AS (
    SELECT window_start, sum(n) FILTER (contest = 1) AS events,
           first(item ORDER BY n DESC, seen, item) FILTER (contest = 1) AS top_action,
           first(item ORDER BY n DESC, seen, item) FILTER (contest = 2) AS top_product,
           first(item ORDER BY n DESC, seen, item) FILTER (contest = 3) AS top_category
    FROM counts GROUP BY window_start
),
sales AS (
    SELECT window_start, count(event_id) AS order_events, coalesce(sum(order_total::DECIMAL(28, 2)), 0) AS revenue,
           count(*) FILTER (status = 'placed') AS orders_placed,
           count(*) FILTER (status = 'delivered') AS orders_delivered,
           count(*) FILTER (status = 'cancelled') AS orders_cancelled
    FROM axis LEFT JOIN timed_orders USING (window_start) GROUP BY window_start
)
SELECT window_start, coalesce(events, 0)::BIGINT AS behavior_events, coalesce(top_action, 'none') AS top_action,
       coalesce(top_product, 'none') AS top_product, coalesce(top_category, 'none') AS top_category, order_events,
       round((revenue * 100)::BIGINT / greatest(order_events, 1)) / 100 AS avg_order_value,
       revenue::DOUBLE AS total_revenue, orders_placed, orders_delivered, orders_cancelled
FROM sales LEFT JOIN traffic USING (window_start)
