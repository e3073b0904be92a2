WITH RECURSIVE paid_for AS (
    SELECT DISTINCT p.user_id AS payer, o.user_id AS buyer
    FROM payment_events AS p JOIN order_events AS o USING (order_id) WHERE p.user_id <> o.user_id
),
partners AS (SELECT DISTINCT unnest([payer, buyer]) AS user_id, unnest([buyer, payer]) AS partner FROM paid_for),
reached(user_id, other) AS (
    SELECT user_id, partner FROM partners
    UNION
    SELECT reached.user_id, partner FROM reached JOIN partners ON partners.user_id = reached.other
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM partners WHERE partners.user_id = reached.user_id) AS links
FROM reached
GROUP BY user_id
