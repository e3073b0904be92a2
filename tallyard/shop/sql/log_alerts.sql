-- uses: job_records
WITH checked AS (
    SELECT *, amount > 50000 AND account_age_days < 7 AS high, format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS shown
    FROM job_records WHERE job = 'fraud' AND accepted AND topic = 'payments' AND status IN ('initiated', 'success')
)
SELECT partition_no, msg_offset, 'alert-' || payment_id AS alert_id, arrived_at AS raised_at,
       if(high, 'new_account_large_payment', 'very_large_payment') AS rule, if(high, 'HIGH', 'MEDIUM') AS severity,
       user_id, payment_id, order_id, amount,
       if(high, 'account age=' || account_age_days || ' days, amount=' || shown,
          'amount=' || shown || ' exceeds threshold') AS detail
FROM checked
WHERE high OR amount > 200000
