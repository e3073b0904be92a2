-- uses: job_records
WITH counted AS (SELECT * FROM job_records WHERE job = 'analytics' AND accepted),
entries AS (
    SELECT window_start, arrived_at, order_total,
           unnest(['action', 'product', 'category', 'device', 'country', 'behavior']) AS section,
           unnest([action, product_id, category, device, country, 'all']) AS item
    FROM counted WHERE topic = 'behavior'
    UNION ALL
    SELECT window_start, arrived_at, order_total, unnest(['status', 'orders']), unnest([status, 'all'])
    FROM counted WHERE topic = 'orders'
)
SELECT window_start, section, item, count(*) AS events,
       (row_number() OVER (PARTITION BY window_start, section
                           ORDER BY count(*) DESC, min(arrived_at), item))::INTEGER AS ranking,
       (sum(order_total::DECIMAL(28, 2)) FILTER (section = 'orders'))::DOUBLE AS total_revenue,
       total_revenue / count(*) AS avg_order_value
FROM entries
GROUP BY window_start, section, item
QUALIFY ranking <= CASE section WHEN 'product' THEN 5 WHEN 'category' THEN 3 WHEN 'country' THEN 3 ELSE ranking END
