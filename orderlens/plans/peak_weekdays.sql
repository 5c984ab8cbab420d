-- Orders and revenue for every weekday (1..7), ranked by orders.
WITH grid AS (SELECT CAST(b AS INTEGER) AS weekday FROM range(1, 7 + 1) t(b)),
agg AS (SELECT isodow(datetime) AS weekday, count(*) AS orders, sum(price) AS revenue FROM clean_orders GROUP BY 1)
SELECT g.weekday, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(a.orders, 0) DESC) AS INTEGER) AS rank
FROM grid g LEFT JOIN agg a ON a.weekday = g.weekday
