-- Products sold or listed: listed in the catalog, orders and units sold.
WITH sold AS (SELECT product_id, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units FROM clean_orders GROUP BY 1),
listed AS (SELECT DISTINCT product_id FROM catalog)
SELECT coalesce(s.product_id, l.product_id) AS product_id, l.product_id IS NOT NULL AS in_catalog,
       coalesce(s.orders, 0) AS orders, coalesce(s.units, 0) AS units
FROM sold s FULL OUTER JOIN listed l ON s.product_id = l.product_id
