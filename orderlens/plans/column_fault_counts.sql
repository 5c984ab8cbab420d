-- Per raw column: rows, NULLs, empty strings, 'Unknown's, '$' prefixes and
-- non-empty cells the cleaner cannot type.
SELECT 'order_id' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_id = '') AS empties, count(*) FILTER (WHERE order_id = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(order_id, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE order_id <> '' AND TRY_CAST(NULLIF(regexp_extract(trim(order_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) IS NULL) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_id = '') AS empties, count(*) FILTER (WHERE customer_id = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(customer_id, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE customer_id <> '' AND TRY_CAST(NULLIF(regexp_extract(trim(customer_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'customer_name' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE customer_name IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_name = '') AS empties, count(*) FILTER (WHERE customer_name = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(customer_name, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE product_id = '') AS empties, count(*) FILTER (WHERE product_id = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(product_id, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE product_id <> '' AND TRY_CAST(NULLIF(regexp_extract(trim(product_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) IS NULL) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'product_name' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE product_name IS NULL) AS nulls,
       count(*) FILTER (WHERE product_name = '') AS empties, count(*) FILTER (WHERE product_name = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(product_name, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'product_category' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE product_category IS NULL) AS nulls,
       count(*) FILTER (WHERE product_category = '') AS empties, count(*) FILTER (WHERE product_category = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(product_category, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE payment_type IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_type = '') AS empties, count(*) FILTER (WHERE payment_type = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(payment_type, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'qty' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE qty IS NULL) AS nulls,
       count(*) FILTER (WHERE qty = '') AS empties, count(*) FILTER (WHERE qty = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(qty, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE qty <> '' AND TRY_CAST(NULLIF(regexp_extract(trim(qty), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'price' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE price IS NULL) AS nulls,
       count(*) FILTER (WHERE price = '') AS empties, count(*) FILTER (WHERE price = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(price, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE price <> '' AND NOT regexp_full_match(trim(price), '[+-]?[0-9]+([.][0-9]*)?')) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'datetime' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE datetime IS NULL) AS nulls,
       count(*) FILTER (WHERE datetime = '') AS empties, count(*) FILTER (WHERE datetime = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(datetime, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE datetime <> '' AND (NOT regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') OR TRY_CAST(regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)', 1) AS TIMESTAMP) IS NULL)) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'country' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE country IS NULL) AS nulls,
       count(*) FILTER (WHERE country = '') AS empties, count(*) FILTER (WHERE country = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(country, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'city' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE city IS NULL) AS nulls,
       count(*) FILTER (WHERE city = '') AS empties, count(*) FILTER (WHERE city = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(city, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'ecommerce_website_name' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE ecommerce_website_name IS NULL) AS nulls,
       count(*) FILTER (WHERE ecommerce_website_name = '') AS empties, count(*) FILTER (WHERE ecommerce_website_name = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(ecommerce_website_name, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'payment_txn_id' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE payment_txn_id IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_txn_id = '') AS empties, count(*) FILTER (WHERE payment_txn_id = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(payment_txn_id, '$')) AS dollar_prefixed,
       CAST(count(*) FILTER (WHERE payment_txn_id <> '' AND TRY_CAST(NULLIF(regexp_extract(trim(payment_txn_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) IS NULL) AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'payment_txn_success' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE payment_txn_success IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_txn_success = '') AS empties, count(*) FILTER (WHERE payment_txn_success = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(payment_txn_success, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
UNION ALL
SELECT 'failure_reason' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE failure_reason IS NULL) AS nulls,
       count(*) FILTER (WHERE failure_reason = '') AS empties, count(*) FILTER (WHERE failure_reason = 'Unknown') AS unknowns,
       count(*) FILTER (WHERE starts_with(failure_reason, '$')) AS dollar_prefixed,
       CAST(0 AS BIGINT) AS untypable
FROM order_feed
