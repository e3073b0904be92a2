-- uses: timed_behavior
SELECT *, count(*) AS events
FROM (
    SELECT window_start, unnest(['action', 'product', 'category', 'device', 'country', 'total']) AS dimension,
           unnest([action, product_id, category, device, country, 'all']) AS item
    FROM timed_behavior WHERE complete
)
GROUP BY ALL
