-- Orders, units and revenue per country and calendar date.
SELECT country, CAST(datetime AS DATE) AS order_date, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM clean_orders GROUP BY 1, 2
