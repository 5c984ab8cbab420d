-- The ten best-selling products of each country, ties included.
SELECT * FROM (
    SELECT country, product_id, units, orders, revenue,
           CAST(rank() OVER (PARTITION BY country ORDER BY units DESC) AS INTEGER) AS rank
    FROM (SELECT country, product_id, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders,
                 CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
          FROM clean_orders GROUP BY country, product_id))
WHERE rank <= 10
