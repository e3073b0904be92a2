-- uses: job_records
WITH counted AS (SELECT * FROM job_records WHERE job = 'fraud' AND accepted)
SELECT window_start, 'status' AS section, status AS item, count(*) AS events,
       (row_number() OVER (PARTITION BY window_start
           ORDER BY count(*) DESC, min(arrived_at), status))::INTEGER AS ranking
FROM counted WHERE topic = 'payments'
GROUP BY window_start, status
UNION ALL
SELECT window_start, 'total',
       unnest(['payments', 'failed_payments', 'alerts_raised', 'order_events', 'cancelled_orders']),
       unnest([count(*) FILTER (topic = 'payments'),
               count(*) FILTER (topic = 'payments' AND status = 'failed'),
               count(*) FILTER (topic = 'payments' AND status IN ('initiated', 'success')
                                AND (amount > 200000 OR amount > 50000 AND account_age_days < 7)),
               count(*) FILTER (topic = 'orders'),
               count(*) FILTER (topic = 'orders' AND status = 'cancelled')]),
       NULL
FROM counted
GROUP BY window_start
