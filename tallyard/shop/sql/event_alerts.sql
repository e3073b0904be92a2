-- The payment events that raise an alert.
SELECT *, 'alert-' || payment_id AS alert_id, event_time AS raised_at,
       if(account_age_days < 7, 'new_account_large_payment', 'very_large_payment') AS rule,
       if(account_age_days < 7, 'HIGH', 'MEDIUM') AS severity
FROM payment_events
WHERE status IN ('initiated', 'success') AND event_time IS NOT NULL
  AND (user_id || payment_id || order_id || account_age_days) IS NOT NULL
  AND (amount > 200000 OR amount > 50000 AND account_age_days < 7)
