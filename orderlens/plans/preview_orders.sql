-- The five cleaned orders with the smallest order ids.
SELECT * FROM clean_orders ORDER BY order_id LIMIT 5
