-- Connected components of (order_id, payment_txn_id) pairs linked by shared ids.
WITH RECURSIVE pairs AS (SELECT DISTINCT order_id, payment_txn_id FROM complete_orders),
walk(order_id, payment_txn_id, reach) AS (
    SELECT order_id, payment_txn_id, order_id FROM pairs
    UNION
    SELECT w.order_id, w.payment_txn_id, p2.order_id
    FROM walk w
    JOIN pairs p1 ON p1.order_id = w.reach
    JOIN pairs p2 ON p2.payment_txn_id = p1.payment_txn_id OR p2.order_id = p1.order_id),
groups AS (SELECT order_id, payment_txn_id, min(reach) AS group_id FROM walk GROUP BY 1, 2)
SELECT order_id, payment_txn_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
