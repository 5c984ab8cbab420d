-- Orders and revenue for every hour (0..23), ranked by orders.
WITH grid AS (SELECT CAST(b AS INTEGER) AS hour FROM range(0, 23 + 1) t(b)),
agg AS (SELECT hour(datetime) AS hour, count(*) AS orders, sum(price) AS revenue FROM clean_orders GROUP BY 1)
SELECT g.hour, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(a.orders, 0) DESC) AS INTEGER) AS rank
FROM grid g LEFT JOIN agg a ON a.hour = g.hour
