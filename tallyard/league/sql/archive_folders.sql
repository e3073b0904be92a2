WITH filed AS (
    SELECT if(contains(lower(topic), 'match'), 'matches', 'standings') AS kind,
           timezone('UTC', arrived_at)::DATE AS archive_date,
           coalesce(json_valid(try(decode(msg_value))), false) AS is_json
    FROM league_log
)
SELECT 'raw/' || kind || strftime(archive_date, '/year=%Y/month=%m/day=%d') AS folder, kind, archive_date,
       count(*) FILTER (is_json) AS documents, count(*) FILTER (NOT is_json) AS skipped
FROM filed
GROUP BY kind, archive_date
