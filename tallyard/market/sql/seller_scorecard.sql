-- uses: sold_items, merged_orders, reviews
WITH sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count, count(*) AS item_count,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items
    FROM sold_items LEFT JOIN merged_orders USING (order_id) WHERE seller_id IS NOT NULL GROUP BY seller_id
),
scores AS (
    SELECT seller_id, count(*) AS n, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, review_id, order_id, review_score FROM sold_items JOIN reviews USING (order_id))
    WHERE review_score BETWEEN 1 AND 5 GROUP BY seller_id
)
SELECT sales.*, coalesce(n, 0) AS review_count, avg_review_score
FROM sales LEFT JOIN scores USING (seller_id)
