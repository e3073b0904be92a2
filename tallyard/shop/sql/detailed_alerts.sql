-- uses: event_alerts
SELECT alert_id, raised_at, rule, severity, user_id, payment_id, order_id, amount,
       if(severity = 'HIGH', 'account age=' || account_age_days || ' days, amount=' || shown,
          'amount=' || shown || ' exceeds threshold') AS detail
FROM (SELECT *, format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS shown FROM event_alerts)
