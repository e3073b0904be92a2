-- uses: log_documents
SELECT topic, league_code AS competition_code, count(*) AS records,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM log_documents
WHERE league_code NOT IN ('WC', 'CL', 'BL1', 'DED', 'BSA', 'PD', 'FL1', 'ELC', 'PPL', 'EC', 'SA', 'PL')
GROUP BY ALL
