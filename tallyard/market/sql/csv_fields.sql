-- Every data record with its unquoted fields in a list; an empty field is null.
SELECT file_name, record_no, dataset,
       [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
FROM market_csv_records
WHERE record_no <> 1
