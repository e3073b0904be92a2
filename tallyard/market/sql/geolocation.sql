-- uses: csv_fields
SELECT f[1] AS geolocation_zip_code_prefix, try_cast(f[2] AS DOUBLE) AS geolocation_lat,
       try_cast(f[3] AS DOUBLE) AS geolocation_lng, f[4] AS geolocation_city, f[5] AS geolocation_state
FROM csv_fields
WHERE dataset = 'geolocation' AND len(f) = 5
