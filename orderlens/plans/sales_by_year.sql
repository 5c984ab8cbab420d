-- Orders, units and revenue per calendar year of the order time.
SELECT CAST(year(datetime) AS INTEGER) AS year, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM clean_orders GROUP BY 1
