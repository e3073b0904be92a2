-- uses: current_customers, payments, reviews, categories
SELECT *, count(*) AS child_rows
FROM (
    SELECT 'orders_customers' AS relation, customer_id AS missing_key
    FROM market_orders ANTI JOIN current_customers USING (customer_id)
    UNION ALL SELECT 'items_orders', order_id FROM market_order_items ANTI JOIN market_orders USING (order_id)
    UNION ALL SELECT 'payments_orders', order_id FROM payments ANTI JOIN market_orders USING (order_id)
    UNION ALL SELECT 'reviews_orders', order_id FROM reviews ANTI JOIN market_orders USING (order_id)
    UNION ALL SELECT 'items_products', product_id FROM market_order_items ANTI JOIN market_products USING (product_id)
    UNION ALL SELECT 'items_sellers', seller_id FROM market_order_items ANTI JOIN market_sellers USING (seller_id)
    UNION ALL SELECT 'products_categories', product_category_name
    FROM market_products ANTI JOIN categories USING (product_category_name)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
