-- The orders for which the hand-kept lookup has a valid delivery date.
-- uses: csv_fields
SELECT DISTINCT f[1] AS order_id
FROM csv_fields
WHERE dataset = 'delivery_dates' AND len(f) = 2 AND f[1] IS NOT NULL
  AND try_cast(regexp_extract(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) IS NOT NULL
