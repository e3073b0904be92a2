-- uses: current_customers
SELECT DISTINCT customer_id, customer_zip_code_prefix, order_id, order_status
FROM market_orders JOIN current_customers USING (customer_id)
