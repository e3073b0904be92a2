SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM league_payloads
