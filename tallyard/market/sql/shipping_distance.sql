-- uses: sold_items, merged_orders, current_customers, geolocation
WITH places AS (
    SELECT zip, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocation)
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY zip
),
shipments AS (
    SELECT order_id, seller_id, coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight
    FROM sold_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, seller_id, seller_zip, customer_zip, freight,
       2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2))
           AS distance_km
FROM shipments LEFT JOIN merged_orders USING (order_id)
LEFT JOIN (SELECT seller_id, min(seller_zip_code_prefix) AS seller_zip FROM market_sellers GROUP BY ALL)
    USING (seller_id)
LEFT JOIN (SELECT customer_id, min(customer_zip_code_prefix) AS customer_zip FROM current_customers GROUP BY ALL)
USING (customer_id)
LEFT JOIN places AS a ON a.zip = seller_zip
LEFT JOIN places AS b ON b.zip = customer_zip
