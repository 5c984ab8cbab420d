-- The cleaned order feed, in DuckDB SQL: typing, completeness, then one row
-- per order id and one per payment id, survivors chosen by the other key
-- and then the remaining columns in schema order, NULLs last.
WITH one_per_order AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY payment_txn_id ASC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
                     product_id ASC NULLS LAST, product_name ASC NULLS LAST, product_category ASC NULLS LAST,
                     payment_type ASC NULLS LAST, qty ASC NULLS LAST, price ASC NULLS LAST, datetime ASC NULLS LAST,
                     country ASC NULLS LAST, city ASC NULLS LAST, ecommerce_website_name ASC NULLS LAST,
                     payment_txn_success ASC NULLS LAST, failure_reason ASC NULLS LAST) AS rn
        FROM complete_orders)
    WHERE rn = 1
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY payment_txn_id
        ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
                 product_id ASC NULLS LAST, product_name ASC NULLS LAST, product_category ASC NULLS LAST,
                 payment_type ASC NULLS LAST, qty ASC NULLS LAST, price ASC NULLS LAST, datetime ASC NULLS LAST,
                 country ASC NULLS LAST, city ASC NULLS LAST, ecommerce_website_name ASC NULLS LAST,
                 payment_txn_success ASC NULLS LAST, failure_reason ASC NULLS LAST) AS rn
    FROM one_per_order)
WHERE rn = 1
