WITH extracts AS (
    SELECT extract_date, row_number() OVER by_date AS extract_no, lead(extract_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT extract_date FROM market_customers) WINDOW by_date AS (ORDER BY extract_date)
),
cities AS (
    SELECT customer_id, customer_unique_id, extract_date, min(customer_city) AS customer_city
    FROM market_customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY ALL
),
stays AS (
    SELECT *, extract_no - row_number() OVER (PARTITION BY customer_id, customer_unique_id, customer_city
                                              ORDER BY extract_date) AS stay
    FROM cities JOIN extracts USING (extract_date)
)
SELECT md5(customer_id || '-' || customer_unique_id) AS row_key, customer_id, customer_unique_id, customer_city,
       min(extract_date) AS valid_from, last(next_date ORDER BY extract_date) AS valid_to
FROM stays
GROUP BY customer_id, customer_unique_id, customer_city, stay
