-- Order and payment ids held by more than one typed complete row.
SELECT 'order_id' AS key_column, order_id AS key_value, count(*) AS occurrences
FROM complete_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_txn_id', CAST(payment_txn_id AS BIGINT), count(*)
FROM complete_orders GROUP BY payment_txn_id HAVING count(*) > 1
