-- uses: timed_orders
SELECT window_start, section, item, count(*) AS events, sum(quantity)::BIGINT AS units,
       (row_number() OVER (PARTITION BY window_start, section
                           ORDER BY sum(quantity) DESC, min(event_time), item))::INTEGER AS ranking
FROM (SELECT *, unnest(['product', 'category']) AS section, unnest([product_id, category]) AS item FROM timed_orders)
WHERE complete
GROUP BY window_start, section, item
QUALIFY ranking <= if(section = 'product', 5, 3)
