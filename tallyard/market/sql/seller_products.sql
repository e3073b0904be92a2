SELECT items.order_id, products.product_id, sellers.seller_id
FROM market_order_items AS items
LEFT JOIN market_products AS products ON products.product_id = items.product_id
LEFT JOIN market_sellers AS sellers ON sellers.seller_id = items.seller_id
