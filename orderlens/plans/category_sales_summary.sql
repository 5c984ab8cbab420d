-- Units, orders, revenue and share of all units per category.
SELECT product_category, units, orders, revenue,
       CASE WHEN sum(units) OVER () <> 0 THEN CAST(units AS DOUBLE) / sum(units) OVER () END AS unit_share
FROM (SELECT product_category, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders,
             CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
      FROM clean_orders GROUP BY product_category)
