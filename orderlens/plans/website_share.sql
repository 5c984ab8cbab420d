-- Orders, revenue and share of all orders per shop front.
SELECT ecommerce_website_name, orders, revenue, CAST(orders AS DOUBLE) / sum(orders) OVER () AS order_share
FROM (SELECT ecommerce_website_name, count(*) AS orders, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
      FROM clean_orders GROUP BY ecommerce_website_name)
