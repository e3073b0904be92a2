-- uses: csv_fields
SELECT file_name, record_no, f[1] AS review_id, f[2] AS order_id,
       try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS review_score,
       f[4] AS review_comment_title, f[5] AS review_comment_message,
       timezone('UTC', try_strptime(if(length(f[6]) = 19, f[6], NULL), '%Y-%m-%d %H:%M:%S')) AS review_creation_date,
       timezone('UTC', try_strptime(if(length(f[7]) = 19, f[7], NULL), '%Y-%m-%d %H:%M:%S')) AS review_answer_timestamp
FROM csv_fields
WHERE dataset = 'order_reviews' AND len(f) = 7
