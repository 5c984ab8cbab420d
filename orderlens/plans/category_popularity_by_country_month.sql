-- Units and orders of each (country, category) in every month 1..12.
WITH keys AS (SELECT DISTINCT country, product_category FROM clean_orders),
grid AS (SELECT country, product_category, m AS month FROM keys, range(1, 13) t(m)),
agg AS (SELECT country, product_category, month(datetime) AS month, sum(qty) AS units, count(*) AS orders
        FROM clean_orders GROUP BY ALL)
SELECT g.country, g.product_category, CAST(g.month AS INTEGER) AS month,
       CAST(coalesce(a.units, 0) AS BIGINT) AS units, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.units, 0) - lag(coalesce(a.units, 0)) OVER (PARTITION BY g.country, g.product_category ORDER BY g.month) AS BIGINT) AS units_change
FROM grid g LEFT JOIN agg a
  ON a.country = g.country AND a.product_category = g.product_category AND a.month = g.month
