-- uses: sold_items, merged_orders, categories
SELECT date_trunc('month', timezone('UTC', order_purchase_timestamp))::DATE AS month_start,
       coalesce(english, native, 'unknown') AS category, count(DISTINCT order_id) AS order_count,
       count(*) AS item_count,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue, coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight
FROM sold_items JOIN merged_orders USING (order_id)
LEFT JOIN (SELECT product_id, min(product_category_name) AS native FROM market_products GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_category_name AS native, min(product_category_name_english) AS english
           FROM categories GROUP BY ALL) USING (native)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
