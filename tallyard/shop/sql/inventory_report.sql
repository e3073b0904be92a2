-- uses: job_records
WITH entries AS (
    SELECT window_start, arrived_at, status, quantity,
           unnest(['status', 'warehouse', 'product', 'category', 'total']) AS section,
           unnest([status, warehouse_id, product_id, category, 'all']) AS item
    FROM job_records WHERE job = 'inventory' AND accepted
)
SELECT window_start, section, item, count(*) AS events, sum(quantity)::BIGINT AS units,
       (row_number() OVER (PARTITION BY window_start, section
                           ORDER BY if(section IN ('product', 'category'), sum(quantity), count(*)) DESC,
                                    min(arrived_at), item))::INTEGER AS ranking,
       (sum(if(status = 'placed', quantity, 0)) FILTER (section = 'total'))::BIGINT AS units_ordered,
       (sum(if(status = 'delivered', quantity, 0)) FILTER (section = 'total'))::BIGINT AS units_delivered,
       (sum(if(status = 'cancelled', quantity, 0)) FILTER (section = 'total'))::BIGINT AS units_cancelled,
       CASE WHEN units_ordered > 0 THEN round(1000 * units_delivered / units_ordered) / 10 END AS fulfillment_rate
FROM entries
GROUP BY window_start, section, item
QUALIFY ranking <= CASE section WHEN 'product' THEN 5 WHEN 'category' THEN 3 ELSE ranking END
