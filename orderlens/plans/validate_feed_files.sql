-- Every delivered file checked against the manifest.
WITH actual AS (SELECT src_file AS file_name, count(*) AS actual_rows FROM order_feed GROUP BY 1),
joined AS (
    SELECT coalesce(f.file_name, a.file_name) AS file_name, f.file_name IS NOT NULL AS listed,
           coalesce(a.actual_rows, 0) AS actual_rows, f.declared_rows,
           CASE WHEN f.header IS NULL THEN CAST([] AS VARCHAR[])
                ELSE list_filter(['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'product_category', 'payment_type', 'qty', 'price', 'datetime', 'country', 'city', 'ecommerce_website_name', 'payment_txn_id', 'payment_txn_success', 'failure_reason'], lambda x: NOT list_contains(f.header, x)) END AS missing_columns,
           CASE WHEN f.header IS NULL THEN CAST([] AS VARCHAR[])
                ELSE list_filter(f.header, lambda x: NOT list_contains(['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'product_category', 'payment_type', 'qty', 'price', 'datetime', 'country', 'city', 'ecommerce_website_name', 'payment_txn_id', 'payment_txn_success', 'failure_reason'], x)) END AS extra_columns,
           f.header IS NOT NULL
             AND len(list_filter(['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'product_category', 'payment_type', 'qty', 'price', 'datetime', 'country', 'city', 'ecommerce_website_name', 'payment_txn_id', 'payment_txn_success', 'failure_reason'], lambda x: NOT list_contains(f.header, x))) = 0
             AND list_filter(f.header, lambda x: list_contains(['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'product_category', 'payment_type', 'qty', 'price', 'datetime', 'country', 'city', 'ecommerce_website_name', 'payment_txn_id', 'payment_txn_success', 'failure_reason'], x)) <> ['order_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'product_category', 'payment_type', 'qty', 'price', 'datetime', 'country', 'city', 'ecommerce_website_name', 'payment_txn_id', 'payment_txn_success', 'failure_reason'] AS reordered
    FROM feed_files f FULL OUTER JOIN actual a ON a.file_name = f.file_name)
SELECT *, CASE WHEN NOT listed THEN 'unlisted'
               WHEN len(missing_columns) > 0 THEN 'missing_columns'
               WHEN actual_rows = 0 THEN 'empty'
               WHEN declared_rows IS NULL THEN 'count_unknown'
               WHEN declared_rows <> actual_rows THEN 'count_mismatch'
               ELSE 'ok' END AS status
FROM joined
