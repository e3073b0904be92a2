-- uses: merged_orders, current_customers
WITH dated AS (
    SELECT order_id, customer_id,
           (SELECT max(extract_date) FROM (SELECT DISTINCT extract_date FROM market_customers)
            WHERE extract_date <= timezone('UTC', order_purchase_timestamp)::DATE) AS as_of_date
    FROM merged_orders
)
SELECT *,
       (SELECT min(customer_city) FROM market_customers AS c
        WHERE c.customer_id = dated.customer_id AND c.extract_date = as_of_date) AS city_at_purchase,
       (SELECT min(customer_city) FROM current_customers AS c WHERE c.customer_id = dated.customer_id) AS current_city
FROM dated
