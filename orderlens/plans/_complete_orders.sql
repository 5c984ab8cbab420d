-- Typed order feed rows with every required value, before deduplication.
WITH typed AS (
    SELECT
        TRY_CAST(NULLIF(regexp_extract(trim(order_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS order_id,
        TRY_CAST(NULLIF(regexp_extract(trim(customer_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS customer_id,
        NULLIF(customer_name, '') AS customer_name,
        TRY_CAST(NULLIF(regexp_extract(trim(product_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS product_id,
        NULLIF(product_name, '') AS product_name,
        NULLIF(product_category, '') AS product_category,
        NULLIF(payment_type, '') AS payment_type,
        TRY_CAST(NULLIF(regexp_extract(trim(qty), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS qty,
        CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+([.][0-9]*)?')
             THEN TRY_CAST(trim(price) AS DECIMAL(18, 2)) END AS price,
        CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
             THEN TRY_CAST(regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' '
                           || regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)', 1)
                           AS TIMESTAMP) END AS datetime,
        NULLIF(country, '') AS country,
        NULLIF(city, '') AS city,
        NULLIF(ecommerce_website_name, '') AS ecommerce_website_name,
        TRY_CAST(NULLIF(regexp_extract(trim(payment_txn_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS payment_txn_id,
        NULLIF(payment_txn_success, '') AS payment_txn_success,
        NULLIF(failure_reason, '') AS failure_reason
    FROM order_feed
),
complete AS (
    SELECT * FROM typed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL
      AND product_id IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL
      AND payment_type IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND datetime IS NOT NULL
      AND country IS NOT NULL AND city IS NOT NULL AND ecommerce_website_name IS NOT NULL
      AND payment_txn_id IS NOT NULL AND payment_txn_success IS NOT NULL
)
SELECT * FROM complete
