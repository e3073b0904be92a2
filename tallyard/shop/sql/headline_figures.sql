-- uses: timed_behavior, timed_orders, event_alerts, inventory_summary
SELECT (SELECT count(*) FROM timed_behavior) AS behavior_events,
       (SELECT count(*) FROM timed_orders) AS order_events,
       (SELECT coalesce(sum(order_total::DECIMAL(28, 2)), 0)::DOUBLE FROM timed_orders) AS total_revenue,
       (SELECT count(*) FROM event_alerts) AS total_alerts,
       (SELECT count(*) FROM event_alerts WHERE severity = 'HIGH') AS high_alerts,
       (SELECT avg(fulfillment_rate) FROM inventory_summary) AS avg_fulfillment_rate
