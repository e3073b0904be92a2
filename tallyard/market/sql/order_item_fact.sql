-- uses: first_loaded_items
SELECT order_id, order_item_id, product_id, seller_id, price FROM first_loaded_items
