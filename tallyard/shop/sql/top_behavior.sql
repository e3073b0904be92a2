-- uses: timed_behavior
SELECT window_start, section, item, count(*) AS events,
       (row_number() OVER (PARTITION BY window_start, section
                           ORDER BY count(*) DESC, min(event_time), item))::INTEGER AS ranking
FROM (
    SELECT *, unnest(['action', 'product', 'category', 'device', 'country']) AS section,
           unnest([action, product_id, category, device, country]) AS item
    FROM timed_behavior WHERE complete
)
GROUP BY window_start, section, item
QUALIFY ranking <= CASE section WHEN 'product' THEN 5 WHEN 'category' THEN 3 WHEN 'country' THEN 3 ELSE ranking END
