-- uses: categories, geolocation, payments, reviews, current_customers, dim_orders, customer_orders, seller_products
WITH fact AS (SELECT order_id, order_item_id, product_id, seller_id, price FROM market_order_items)
SELECT model, count(content) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'src_orders' AS model, to_json(t) AS content FROM market_orders AS t
    UNION ALL SELECT 'src_products', to_json(t) FROM market_products AS t
    UNION ALL SELECT 'src_sellers', to_json(t) FROM market_sellers AS t
    UNION ALL SELECT 'src_order_items', to_json(t) FROM (SELECT * EXCLUDE (load_date) FROM market_order_items) AS t
    UNION ALL SELECT 'src_customers', to_json(t) FROM current_customers AS t
    UNION ALL SELECT 'src_categories', to_json(t) FROM categories AS t
    UNION ALL SELECT 'src_geolocation', to_json(t) FROM geolocation AS t
    UNION ALL SELECT 'src_order_payments', to_json(t) FROM payments AS t
    UNION ALL SELECT 'src_order_reviews', to_json(t) FROM (SELECT * EXCLUDE (file_name, record_no) FROM reviews) AS t
    UNION ALL SELECT 'dim_orders', to_json(t) FROM dim_orders AS t
    UNION ALL SELECT 'fct_cust_orders', to_json(t) FROM customer_orders AS t
    UNION ALL SELECT 'dim_seller_products', to_json(t) FROM seller_products AS t
    UNION ALL SELECT unnest(['fct_order_items', 'mat_order_placed']), to_json(t) FROM fact AS t
)
RIGHT JOIN (
    SELECT unnest(['src_orders', 'src_products', 'src_sellers', 'src_order_items', 'src_customers', 'src_categories',
                   'src_geolocation', 'src_order_payments', 'src_order_reviews', 'dim_orders', 'fct_cust_orders',
                   'dim_seller_products', 'fct_order_items', 'mat_order_placed']) AS model
) USING (model)
GROUP BY model
