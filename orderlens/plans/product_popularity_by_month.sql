-- Units and orders of each product in every month 1..12, years pooled,
-- with the change from the previous month.
WITH keys AS (SELECT DISTINCT product_id FROM clean_orders),
grid AS (SELECT product_id, m AS month FROM keys, range(1, 13) t(m)),
agg AS (SELECT product_id, month(datetime) AS month, sum(qty) AS units, count(*) AS orders
        FROM clean_orders GROUP BY ALL)
SELECT g.product_id, CAST(g.month AS INTEGER) AS month,
       CAST(coalesce(a.units, 0) AS BIGINT) AS units, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.units, 0) - lag(coalesce(a.units, 0)) OVER (PARTITION BY g.product_id ORDER BY g.month) AS BIGINT) AS units_change
FROM grid g LEFT JOIN agg a ON a.product_id = g.product_id AND a.month = g.month
