-- uses: csv_fields
SELECT f[1] AS product_category_name, f[2] AS product_category_name_english
FROM csv_fields
WHERE dataset = 'categories' AND len(f) = 2
