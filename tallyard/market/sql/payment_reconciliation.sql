-- uses: sold_items, payments
SELECT order_id, coalesce(due, 0)::DECIMAL(28, 2) AS amount_due, coalesce(paid, 0)::DECIMAL(28, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(28, 2) AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments' WHEN paid = due THEN 'settled'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS verdict
FROM (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM sold_items GROUP BY ALL)
FULL JOIN (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL)
USING (order_id)
WHERE order_id IS NOT NULL
