-- uses: timed_orders
SELECT coalesce(sum(units) FILTER (status = 'placed'), 0)::BIGINT AS total_ordered,
       coalesce(sum(units) FILTER (status = 'delivered'), 0)::BIGINT AS total_delivered,
       coalesce(sum(units) FILTER (status = 'cancelled'), 0)::BIGINT AS total_cancelled
FROM timed_orders
