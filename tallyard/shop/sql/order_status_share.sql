-- uses: timed_orders
SELECT status, count(event_id) AS events, 100 * count(event_id) / nullif(sum(count(event_id)) OVER (), 0) AS share_pct
FROM (VALUES ('placed'), ('delivered'), ('cancelled')) AS wanted(status) LEFT JOIN timed_orders USING (status)
GROUP BY status
