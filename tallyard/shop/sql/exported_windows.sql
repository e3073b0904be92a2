-- uses: log_records
WITH active AS (
    SELECT arrival_date, window_start,
           count(*) FILTER (topic = 'behavior') AS behavior_events, count(*) FILTER (topic = 'orders') AS order_events,
           sum(order_total::DECIMAL(28, 2)) FILTER (topic = 'orders') AS total_revenue,
           sum(coalesce(quantity, 1)) FILTER (topic = 'orders') AS units
    FROM log_records WHERE readable AND topic IN ('behavior', 'orders')
    GROUP BY ALL
),
axis AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 SECONDS)) AS window_start
    FROM active GROUP BY arrival_date
)
SELECT window_start, coalesce(behavior_events, 0) AS behavior_events, coalesce(order_events, 0) AS order_events,
       coalesce(total_revenue, 0)::DOUBLE AS total_revenue, coalesce(units, 0)::BIGINT AS units
FROM axis LEFT JOIN active USING (window_start)
