-- Repeated order and payment ids: rows, distinct rows and the columns that
-- differ among them, in schema order.
SELECT 'order_id' AS key_column, CAST(order_id AS BIGINT) AS key_value, count(*) AS "rows",
       count(DISTINCT ROW(order_id, customer_id, customer_name, product_id, product_name, product_category, payment_type, qty, price, datetime, country, city, ecommerce_website_name, payment_txn_id, payment_txn_success, failure_reason)) AS distinct_rows,
       list_filter([CASE WHEN count(DISTINCT ROW(customer_id)) > 1 THEN 'customer_id' END, CASE WHEN count(DISTINCT ROW(customer_name)) > 1 THEN 'customer_name' END, CASE WHEN count(DISTINCT ROW(product_id)) > 1 THEN 'product_id' END, CASE WHEN count(DISTINCT ROW(product_name)) > 1 THEN 'product_name' END, CASE WHEN count(DISTINCT ROW(product_category)) > 1 THEN 'product_category' END, CASE WHEN count(DISTINCT ROW(payment_type)) > 1 THEN 'payment_type' END, CASE WHEN count(DISTINCT ROW(qty)) > 1 THEN 'qty' END, CASE WHEN count(DISTINCT ROW(price)) > 1 THEN 'price' END, CASE WHEN count(DISTINCT ROW(datetime)) > 1 THEN 'datetime' END, CASE WHEN count(DISTINCT ROW(country)) > 1 THEN 'country' END, CASE WHEN count(DISTINCT ROW(city)) > 1 THEN 'city' END, CASE WHEN count(DISTINCT ROW(ecommerce_website_name)) > 1 THEN 'ecommerce_website_name' END, CASE WHEN count(DISTINCT ROW(payment_txn_id)) > 1 THEN 'payment_txn_id' END, CASE WHEN count(DISTINCT ROW(payment_txn_success)) > 1 THEN 'payment_txn_success' END, CASE WHEN count(DISTINCT ROW(failure_reason)) > 1 THEN 'failure_reason' END], lambda x: x IS NOT NULL) AS differing_columns
FROM complete_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_txn_id' AS key_column, CAST(payment_txn_id AS BIGINT) AS key_value, count(*) AS "rows",
       count(DISTINCT ROW(order_id, customer_id, customer_name, product_id, product_name, product_category, payment_type, qty, price, datetime, country, city, ecommerce_website_name, payment_txn_id, payment_txn_success, failure_reason)) AS distinct_rows,
       list_filter([CASE WHEN count(DISTINCT ROW(order_id)) > 1 THEN 'order_id' END, CASE WHEN count(DISTINCT ROW(customer_id)) > 1 THEN 'customer_id' END, CASE WHEN count(DISTINCT ROW(customer_name)) > 1 THEN 'customer_name' END, CASE WHEN count(DISTINCT ROW(product_id)) > 1 THEN 'product_id' END, CASE WHEN count(DISTINCT ROW(product_name)) > 1 THEN 'product_name' END, CASE WHEN count(DISTINCT ROW(product_category)) > 1 THEN 'product_category' END, CASE WHEN count(DISTINCT ROW(payment_type)) > 1 THEN 'payment_type' END, CASE WHEN count(DISTINCT ROW(qty)) > 1 THEN 'qty' END, CASE WHEN count(DISTINCT ROW(price)) > 1 THEN 'price' END, CASE WHEN count(DISTINCT ROW(datetime)) > 1 THEN 'datetime' END, CASE WHEN count(DISTINCT ROW(country)) > 1 THEN 'country' END, CASE WHEN count(DISTINCT ROW(city)) > 1 THEN 'city' END, CASE WHEN count(DISTINCT ROW(ecommerce_website_name)) > 1 THEN 'ecommerce_website_name' END, CASE WHEN count(DISTINCT ROW(payment_txn_success)) > 1 THEN 'payment_txn_success' END, CASE WHEN count(DISTINCT ROW(failure_reason)) > 1 THEN 'failure_reason' END], lambda x: x IS NOT NULL) AS differing_columns
FROM complete_orders GROUP BY payment_txn_id HAVING count(*) > 1
