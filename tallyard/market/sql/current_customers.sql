SELECT * EXCLUDE (extract_date)
FROM market_customers
WHERE extract_date = (SELECT max(extract_date) FROM market_customers)
