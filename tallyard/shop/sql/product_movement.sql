-- uses: timed_orders
SELECT window_start, dimension, item, count(*) AS events, sum(quantity)::BIGINT AS units
FROM (SELECT *, unnest(['product', 'category']) AS dimension, unnest([product_id, category]) AS item FROM timed_orders)
WHERE complete
GROUP BY ALL
