-- Top-selling category overall by units; ties all appear.
SELECT product_category, units, orders, revenue, rank FROM (
    SELECT *, CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank
    FROM (SELECT product_category, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders,
                 CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
          FROM clean_orders GROUP BY product_category))
WHERE rank = 1
