-- Countries and (country, city) pairs by orders, ranked within level.
WITH levels AS (
    SELECT 'country' AS level, country, CAST(NULL AS VARCHAR) AS city, count(*) AS orders,
           CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
    FROM clean_orders GROUP BY country
    UNION ALL
    SELECT 'city' AS level, country, city, count(*) AS orders, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
    FROM clean_orders GROUP BY country, city)
SELECT level, country, city, orders, revenue,
       CAST(rank() OVER (PARTITION BY level ORDER BY orders DESC) AS INTEGER) AS rank
FROM levels
