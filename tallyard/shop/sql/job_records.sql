-- Each live job's records, and whether the job can process them.
-- uses: log_records
SELECT 'analytics' AS job, *, (action || product_id || category || device || country) IS NOT NULL AS accepted
FROM log_records WHERE topic = 'behavior'
UNION ALL
SELECT 'analytics', *, status IS NOT NULL AND order_total IS NOT NULL FROM log_records WHERE topic = 'orders'
UNION ALL
SELECT 'inventory', *, (status || quantity || product_id || category || warehouse_id) IS NOT NULL
FROM log_records WHERE topic = 'orders'
UNION ALL
SELECT 'fraud', *, status IS NOT NULL AND (topic = 'orders' OR status NOT IN ('initiated', 'success')
                   OR (user_id || payment_id || order_id || amount || account_age_days) IS NOT NULL)
FROM log_records WHERE topic IN ('orders', 'payments')
