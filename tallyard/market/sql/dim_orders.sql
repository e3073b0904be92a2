SELECT customer_id, order_approved_at, order_delivered_customer_date, order_estimated_delivery_date, order_id,
       order_purchase_timestamp,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(order_status, ' '), ' ')], ' ')
           AS order_status
FROM market_orders
