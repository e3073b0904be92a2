-- uses: timed_orders
SELECT window_start, count(*) AS order_events, sum(units)::BIGINT AS units,
       sum(if(status = 'placed', units, 0))::BIGINT AS units_ordered,
       sum(if(status = 'delivered', units, 0))::BIGINT AS units_delivered,
       sum(if(status = 'cancelled', units, 0))::BIGINT AS units_cancelled,
       count(*) FILTER (status = 'placed') AS orders_placed,
       count(*) FILTER (status = 'delivered') AS orders_delivered,
       count(*) FILTER (status = 'cancelled') AS orders_cancelled,
       coalesce(sum(order_total::DECIMAL(28, 2)), 0)::DOUBLE AS total_revenue,
       round(round(total_revenue * 100) / order_events) / 100 AS avg_order_value,
       if(units_ordered > 0, round(1000 * units_delivered / units_ordered) / 10, NULL) AS fulfillment_rate
FROM timed_orders
GROUP BY window_start
