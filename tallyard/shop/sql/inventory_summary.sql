-- uses: timed_orders
WITH axis AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 SECONDS)) AS window_start
    FROM timed_orders GROUP BY timezone('UTC', event_time)::DATE
),
counts AS (
    SELECT window_start, contest, coalesce(item, 'unknown') AS item, sum(if(contest = 1, 1, units)) AS n,
           min(event_time) AS seen
    FROM (SELECT *, unnest([1, 2, 3]) AS contest, unnest([warehouse_id, product_id, category]) AS item
        FROM timed_orders)
    GROUP BY 1, 2, 3
),
leaders AS (
    SELECT window_start,
           first(item ORDER BY n DESC, seen, item) FILTER (contest = 1) AS top_warehouse,
           first(item ORDER BY n DESC, seen, item) FILTER (contest = 2) AS top_product,
           first(item ORDER BY n DESC, seen, item) FILTER (contest = 3) AS top_category
    FROM counts GROUP BY window_start
),
stock AS (
    SELECT window_start, count(event_id) AS order_events,
           sum(if(status = 'placed', units, 0))::BIGINT AS units_ordered,
           sum(if(status = 'delivered', units, 0))::BIGINT AS units_delivered,
           sum(if(status = 'cancelled', units, 0))::BIGINT AS units_cancelled,
           count(*) FILTER (status = 'placed') AS orders_placed,
           count(*) FILTER (status = 'delivered') AS orders_delivered,
           count(*) FILTER (status = 'cancelled') AS orders_cancelled
    FROM axis LEFT JOIN timed_orders USING (window_start) GROUP BY window_start
)
SELECT window_start, order_events, units_ordered, units_delivered, units_cancelled,
       if(units_ordered > 0, round(1000 * units_delivered / units_ordered) / 10, 0) AS fulfillment_rate,
       coalesce(top_warehouse, 'none') AS top_warehouse, coalesce(top_product, 'none') AS top_product,
       coalesce(top_category, 'none') AS top_category, orders_placed, orders_delivered, orders_cancelled
FROM stock LEFT JOIN leaders USING (window_start)
