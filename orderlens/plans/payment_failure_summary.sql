-- Failed payments per payment type and reason, with the type's failure rate.
WITH known AS (
    SELECT payment_type, failure_reason,
           lower(trim(payment_txn_success)) IN ('false', 'f', 'no', 'n', '0') AS failed
    FROM clean_orders
    WHERE lower(trim(payment_txn_success)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')),
per_type AS (SELECT payment_type, count(*) AS payments, count(*) FILTER (WHERE failed) AS type_failures
             FROM known GROUP BY payment_type)
SELECT k.payment_type, k.failure_reason, count(*) AS failures, t.payments,
       CAST(t.type_failures AS DOUBLE) / t.payments AS failure_rate
FROM known k JOIN per_type t ON t.payment_type = k.payment_type
WHERE k.failed
GROUP BY k.payment_type, k.failure_reason, t.payments, t.type_failures
