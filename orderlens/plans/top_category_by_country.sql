-- Top-selling category per country by units; tied leaders all appear.
SELECT country, product_category, units, orders, revenue, rank FROM (
    SELECT country, product_category, units, orders, revenue,
           CAST(rank() OVER (PARTITION BY country ORDER BY units DESC) AS INTEGER) AS rank
    FROM (SELECT country, product_category, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders,
                 CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
          FROM clean_orders GROUP BY country, product_category))
WHERE rank = 1
