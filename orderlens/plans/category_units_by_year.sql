-- Units per category and year with the change from the previous year.
WITH agg AS (SELECT product_category, CAST(year(datetime) AS INTEGER) AS year, CAST(sum(qty) AS BIGINT) AS units
             FROM clean_orders GROUP BY 1, 2)
SELECT a.product_category, a.year, a.units, a.units - p.units AS units_change
FROM agg a LEFT JOIN agg p ON p.product_category = a.product_category AND p.year = a.year - 1
