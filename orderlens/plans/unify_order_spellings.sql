-- Cleaned orders whose texts take the most frequent spelling of the same letters.
WITH cells AS (
  SELECT column_name, trim(value, ' ') AS value FROM (
    UNPIVOT (SELECT customer_name, product_name, product_category, payment_type, country, city, ecommerce_website_name, failure_reason FROM clean_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE value
  )
), forms AS (
  SELECT column_name, lower(value) AS lower, arg_min(value, (-n, value)) AS form
  FROM (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL) GROUP BY ALL
)
SELECT order_id, customer_id, a.form AS customer_name, product_id, b.form AS product_name, c.form AS product_category, d.form AS payment_type,
       qty, price, datetime, e.form AS country, f.form AS city, g.form AS ecommerce_website_name, payment_txn_id,
       CASE WHEN lower(trim(payment_txn_success)) IN ('true', 't', 'yes', 'y', '1') THEN 'true'
            WHEN lower(trim(payment_txn_success)) IN ('false', 'f', 'no', 'n', '0') THEN 'false' ELSE payment_txn_success END AS payment_txn_success,
       h.form AS failure_reason
FROM clean_orders o
LEFT JOIN forms a ON a.column_name = 'customer_name' AND a.lower = lower(trim(o.customer_name, ' '))
LEFT JOIN forms b ON b.column_name = 'product_name' AND b.lower = lower(trim(o.product_name, ' '))
LEFT JOIN forms c ON c.column_name = 'product_category' AND c.lower = lower(trim(o.product_category, ' '))
LEFT JOIN forms d ON d.column_name = 'payment_type' AND d.lower = lower(trim(o.payment_type, ' '))
LEFT JOIN forms e ON e.column_name = 'country' AND e.lower = lower(trim(o.country, ' '))
LEFT JOIN forms f ON f.column_name = 'city' AND f.lower = lower(trim(o.city, ' '))
LEFT JOIN forms g ON g.column_name = 'ecommerce_website_name' AND g.lower = lower(trim(o.ecommerce_website_name, ' '))
LEFT JOIN forms h ON h.column_name = 'failure_reason' AND h.lower = lower(trim(o.failure_reason, ' '))
