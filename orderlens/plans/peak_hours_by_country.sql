-- Orders and revenue for every hour of each country, ranked within it.
WITH grid AS (SELECT country, CAST(h AS INTEGER) AS hour FROM (SELECT DISTINCT country FROM clean_orders), range(0, 24) t(h)),
agg AS (SELECT country, hour(datetime) AS hour, count(*) AS orders, sum(price) AS revenue FROM clean_orders GROUP BY 1, 2)
SELECT g.country, g.hour, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(rank() OVER (PARTITION BY g.country ORDER BY coalesce(a.orders, 0) DESC) AS INTEGER) AS rank
FROM grid g LEFT JOIN agg a ON a.country = g.country AND a.hour = g.hour
