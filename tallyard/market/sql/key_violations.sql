-- uses: current_customers
SELECT table_name, if(key_value IS NULL, 'not_null', 'unique') AS check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'orders' AS table_name, order_id AS key_value FROM market_orders
    UNION ALL SELECT 'products', product_id FROM market_products
    UNION ALL SELECT 'sellers', seller_id FROM market_sellers
    UNION ALL SELECT 'customers', customer_id FROM current_customers
    UNION ALL SELECT 'order_items', order_id || '#' || order_item_id FROM market_order_items
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
