-- Count of every value of every cleaned column, NULL included, as text.
SELECT 1 AS column_position, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 2 AS column_position, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 3 AS column_position, 'customer_name' AS column_name, customer_name AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 4 AS column_position, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 5 AS column_position, 'product_name' AS column_name, product_name AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 6 AS column_position, 'product_category' AS column_name, product_category AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 7 AS column_position, 'payment_type' AS column_name, payment_type AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 8 AS column_position, 'qty' AS column_name, CAST(qty AS VARCHAR) AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 9 AS column_position, 'price' AS column_name, CAST(price AS VARCHAR) AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 10 AS column_position, 'datetime' AS column_name, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 11 AS column_position, 'country' AS column_name, country AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 12 AS column_position, 'city' AS column_name, city AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 13 AS column_position, 'ecommerce_website_name' AS column_name, ecommerce_website_name AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 14 AS column_position, 'payment_txn_id' AS column_name, CAST(payment_txn_id AS VARCHAR) AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 15 AS column_position, 'payment_txn_success' AS column_name, payment_txn_success AS value, count(*) AS count FROM clean_orders GROUP BY 3
UNION ALL
SELECT 16 AS column_position, 'failure_reason' AS column_name, failure_reason AS value, count(*) AS count FROM clean_orders GROUP BY 3
