-- One row per cleaned order and broken domain rule, with the offending value.
WITH o AS (SELECT *, CAST(year(datetime) AS VARCHAR) AS yr FROM clean_orders),
w AS (SELECT DISTINCT draw, given, value FROM draw_weights)
SELECT order_id, 'unknown_country' AS rule, country AS value FROM o
WHERE country NOT IN (SELECT value FROM w WHERE draw = 'country')
UNION ALL
SELECT order_id, 'city_not_in_country', city FROM o
WHERE country IN (SELECT value FROM w WHERE draw = 'country')
  AND NOT EXISTS (SELECT 1 FROM w WHERE draw = 'city' AND given = o.country AND value = o.city)
UNION ALL
SELECT order_id, 'unknown_category', product_category FROM o
WHERE product_category NOT IN (SELECT value FROM w WHERE draw = 'category')
UNION ALL
SELECT order_id, 'unknown_payment_type', payment_type FROM o
WHERE payment_type NOT IN (SELECT value FROM w WHERE draw = 'payment_type')
UNION ALL
SELECT order_id, 'unknown_website', ecommerce_website_name FROM o
WHERE ecommerce_website_name NOT IN (SELECT value FROM w WHERE draw = 'website')
UNION ALL
SELECT order_id, 'reason_not_for_payment_type', failure_reason FROM o
WHERE failure_reason IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM w WHERE draw = 'failure_reason' AND given = o.payment_type AND value = o.failure_reason)
UNION ALL
SELECT order_id, 'year_out_of_range', yr FROM o
WHERE yr NOT IN (SELECT value FROM w WHERE draw = 'year')
UNION ALL
SELECT order_id, 'non_positive_qty', CAST(qty AS VARCHAR) FROM o WHERE qty <= 0
