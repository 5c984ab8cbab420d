-- The feed with lost cells filled from the catalog, the city list and the
-- customer's other lines, '$' taken off prices and lost years restored.
WITH products AS (
    SELECT product_name, CAST(min(product_id) AS VARCHAR) AS id FROM catalog GROUP BY product_name HAVING count(*) = 1
),
cities AS (
    SELECT value AS city, min(given) AS country FROM draw_weights WHERE draw = 'city' GROUP BY value HAVING count(DISTINCT given) = 1
),
names AS (
    SELECT customer_id, customer_name FROM order_feed
    WHERE customer_id NOT IN ('', 'Unknown') AND customer_name NOT IN ('', 'Unknown')
    GROUP BY customer_id, customer_name QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, customer_name) = 1
),
clocks AS (
    SELECT *, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
        THEN regexp_replace(replace(datetime, 'T', ' '), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') END AS clock
    FROM order_feed
),
dated AS (
    SELECT *, CASE WHEN year(TRY_CAST(clock AS TIMESTAMP)) BETWEEN 1960 AND 1990 THEN
        list_max(list_filter(range(year(loaded_at) - 8, year(loaded_at) + 1),
                             lambda y: coalesce(TRY_CAST(CAST(y AS VARCHAR) || substr(clock, 5) AS TIMESTAMP) <= loaded_at, false))) END AS new_year
    FROM clocks
),
filled AS (
    SELECT f.*,
        CASE WHEN coalesce(f.product_id, '') IN ('', 'Unknown') THEN coalesce(p.id, f.product_id) ELSE f.product_id END AS new_product,
        CASE WHEN coalesce(f.country, '') IN ('', 'Unknown') THEN coalesce(c.country, f.country) ELSE f.country END AS new_country,
        CASE WHEN coalesce(f.customer_name, '') IN ('', 'Unknown') THEN coalesce(n.customer_name, f.customer_name) ELSE f.customer_name END AS new_name,
        CASE WHEN f.price LIKE '$%' THEN substr(f.price, 2) ELSE f.price END AS new_price,
        CASE WHEN new_year IS NULL THEN f.datetime ELSE CAST(new_year AS VARCHAR) || substr(f.datetime, 5) END AS new_datetime
    FROM dated f LEFT JOIN products p USING (product_name) LEFT JOIN cities c USING (city) LEFT JOIN names n USING (customer_id)
)
SELECT order_id, customer_id, new_name AS customer_name, new_product AS product_id, product_name, product_category, payment_type, qty,
       new_price AS price, new_datetime AS datetime, new_country AS country, city, ecommerce_website_name, payment_txn_id,
       payment_txn_success, failure_reason, src_file, loaded_at,
       list_filter([CASE WHEN new_name IS DISTINCT FROM customer_name THEN 'customer_name' END,
                    CASE WHEN new_product IS DISTINCT FROM product_id THEN 'product_id' END,
                    CASE WHEN new_price IS DISTINCT FROM price THEN 'price' END,
                    CASE WHEN new_datetime IS DISTINCT FROM datetime THEN 'datetime' END,
                    CASE WHEN new_country IS DISTINCT FROM country THEN 'country' END], lambda x: x IS NOT NULL) AS repaired_columns
FROM filled
