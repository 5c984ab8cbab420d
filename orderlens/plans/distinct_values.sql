-- Domains of the low-cardinality cleaned columns, NULL included.
SELECT DISTINCT 'country' AS column_name, country AS value FROM clean_orders
UNION ALL
SELECT DISTINCT 'product_category' AS column_name, product_category AS value FROM clean_orders
UNION ALL
SELECT DISTINCT 'payment_type' AS column_name, payment_type AS value FROM clean_orders
UNION ALL
SELECT DISTINCT 'ecommerce_website_name' AS column_name, ecommerce_website_name AS value FROM clean_orders
UNION ALL
SELECT DISTINCT 'failure_reason' AS column_name, failure_reason AS value FROM clean_orders
UNION ALL
SELECT DISTINCT 'payment_txn_success' AS column_name, payment_txn_success AS value FROM clean_orders
