-- Orders whose unit price deviates from the product's median by over 50%.
WITH u AS (SELECT order_id, product_id, CAST(price AS DOUBLE) / qty AS unit_price FROM clean_orders WHERE qty > 0),
m AS (SELECT product_id, median(unit_price) AS median_unit_price FROM u GROUP BY 1)
SELECT u.order_id, u.product_id, u.unit_price, m.median_unit_price,
       abs(u.unit_price - m.median_unit_price) / m.median_unit_price AS deviation
FROM u JOIN m USING (product_id)
WHERE m.median_unit_price <> 0 AND abs(u.unit_price - m.median_unit_price) / m.median_unit_price > 0.5
