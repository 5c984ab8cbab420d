-- Each category's share of its country's units.
SELECT country, product_category, units, orders,
       CASE WHEN sum(units) OVER (PARTITION BY country) <> 0
            THEN CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY country) END AS unit_share
FROM (SELECT country, product_category, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders
      FROM clean_orders GROUP BY country, product_category)
