-- Files whose multiset of business rows equals an earlier delivered file's.
WITH rows_text AS (
    SELECT src_file, loaded_at,
           to_json([order_id, customer_id, customer_name, product_id, product_name, product_category, payment_type,
                    qty, price, datetime, country, city, ecommerce_website_name, payment_txn_id,
                    payment_txn_success, failure_reason]) AS r
    FROM order_feed),
files AS (SELECT src_file, min(loaded_at) AS loaded, count(*) AS "rows", list(r ORDER BY r) AS content
          FROM rows_text GROUP BY src_file),
ranked AS (SELECT src_file, "rows",
                  first_value(src_file) OVER (PARTITION BY content ORDER BY loaded, src_file) AS original_file,
                  row_number() OVER (PARTITION BY content ORDER BY loaded, src_file) AS n
           FROM files)
SELECT src_file, original_file, "rows" FROM ranked WHERE n > 1
