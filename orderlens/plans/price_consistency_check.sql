-- Cleaned orders whose line total is not catalog unit price x qty.
SELECT o.order_id, o.product_id, o.qty, o.price,
       CAST(c.unit_price * o.qty AS DECIMAL(23, 2)) AS expected_price,
       CAST(o.price - CAST(c.unit_price * o.qty AS DECIMAL(23, 2)) AS DECIMAL(24, 2)) AS difference
FROM clean_orders o LEFT JOIN catalog c ON c.product_id = o.product_id
WHERE c.unit_price IS NULL OR CAST(c.unit_price * o.qty AS DECIMAL(23, 2)) <> o.price
