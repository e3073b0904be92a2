-- uses: analytics_summary, inventory_summary
SELECT kind,
       (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, min(window_start), leader))::INTEGER AS ranking,
       leader, count(*) AS windows_led
FROM (
    SELECT 'product' AS kind, top_product AS leader, window_start FROM analytics_summary
    UNION ALL
    SELECT 'warehouse', top_warehouse, window_start FROM inventory_summary
)
GROUP BY kind, leader
QUALIFY ranking <= 10
