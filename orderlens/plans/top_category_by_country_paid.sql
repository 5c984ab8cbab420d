-- Top-selling category per country over successful payments only.
SELECT country, product_category, units, orders, revenue, rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY units DESC) AS INTEGER) AS rank
    FROM (SELECT country, product_category, CAST(sum(qty) AS BIGINT) AS units, count(*) AS orders,
                 CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
          FROM clean_orders
          WHERE lower(trim(payment_txn_success)) IN ('true', 't', 'yes', 'y', '1')
          GROUP BY country, product_category))
WHERE rank = 1
