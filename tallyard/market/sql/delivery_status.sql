-- uses: order_item_fact, dated_orders
SELECT *, if(order_id IN (SELECT order_id FROM dated_orders), 'KNOWN', 'UNKNOWN') AS delivery_status
FROM order_item_fact
