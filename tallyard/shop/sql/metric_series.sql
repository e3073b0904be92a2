-- uses: analytics_summary, inventory_summary
SELECT window_start, behavior_events, total_revenue, avg_order_value, fulfillment_rate
FROM analytics_summary LEFT JOIN inventory_summary USING (window_start)
ORDER BY window_start
