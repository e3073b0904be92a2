-- uses: analytics_summary
SELECT window_start AS event_at, behavior_events AS behavior_count, order_events AS order_count, total_revenue
FROM analytics_summary
ORDER BY window_start DESC
LIMIT 100
