-- uses: log_records
SELECT timezone('UTC', event_time)::DATE AS event_date,
       count(*) FILTER (topic = 'behavior') AS behaviors, count(*) FILTER (topic = 'orders') AS order_events,
       coalesce(sum(order_total::DECIMAL(28, 2)) FILTER (topic = 'orders'), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(coalesce(quantity, 1)) FILTER (topic = 'orders'), 0)::BIGINT AS current_stock,
       count(*) FILTER (arrival_date > timezone('UTC', event_time)::DATE) AS late_events, max(arrival_date) AS last_load
FROM log_records
WHERE topic IN ('behavior', 'orders') AND event_time IS NOT NULL
GROUP BY 1
