-- uses: csv_fields
SELECT file_name, record_no, f[1] AS order_id,
       try_cast(regexp_extract(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS delivery_date
FROM csv_fields
WHERE dataset = 'delivery_dates' AND len(f) = 2
