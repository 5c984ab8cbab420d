-- The ten best-selling products by units, ties included.
SELECT * FROM (
    SELECT product_id, units, orders, revenue,
           CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank
    FROM (SELECT product_id, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders,
                 CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
          FROM clean_orders GROUP BY product_id))
WHERE rank <= 10
