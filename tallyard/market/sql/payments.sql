-- uses: csv_fields
SELECT f[1] AS order_id, try_cast(regexp_extract(f[2], '^[+-]?[0-9]+$') AS INTEGER) AS payment_sequential,
       f[3] AS payment_type, try_cast(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INTEGER) AS payment_installments,
       try_cast(f[5] AS DECIMAL(18, 2)) AS payment_value
FROM csv_fields
WHERE dataset = 'order_payments' AND len(f) = 5
