WITH failed AS (SELECT DISTINCT event_id, user_id, event_time FROM payment_events WHERE status = 'failed')
SELECT ending.event_id, ending.user_id, ending.event_time, count(*) AS failures, min(member.event_time) AS run_start
FROM failed AS ending JOIN failed AS member
  ON member.user_id = ending.user_id
 AND member.event_time > ending.event_time - INTERVAL 10 SECONDS AND member.event_time <= ending.event_time
GROUP BY ALL
HAVING count(*) >= 5
