-- uses: log_records, log_alerts
WITH days AS (
    SELECT arrival_date AS event_date, count(*) FILTER (topic = 'behavior') AS behaviors,
           coalesce(sum(order_total::DECIMAL(28, 2)) FILTER (topic = 'orders'), 0) AS gross,
           coalesce(sum(coalesce(quantity, 1)) FILTER (topic = 'orders'), 0)::BIGINT AS current_stock
    FROM log_records WHERE readable AND topic IN ('behavior', 'orders')
    GROUP BY ALL
),
losses AS (
    SELECT timezone('UTC', raised_at)::DATE AS event_date, count(*) AS alerts, sum(amount::DECIMAL(28, 2)) AS loss
    FROM log_alerts GROUP BY ALL
)
SELECT event_date, behaviors, gross::DOUBLE AS gross_revenue, coalesce(loss, 0)::DOUBLE AS potential_fraud_loss,
       (gross - coalesce(loss, 0))::DOUBLE AS net_revenue, coalesce(alerts, 0) AS alert_count, current_stock,
       round(100 * current_stock / nullif(behaviors, 0)) / 100 AS stock_to_behavior_ratio
FROM days LEFT JOIN losses USING (event_date)
