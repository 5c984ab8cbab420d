-- Cleaned orders whose hash of '42|sample|<order_id>' falls in the lowest 1%.
SELECT * FROM clean_orders
WHERE CAST(('0x' || substr(md5('42|sample|' || CAST(order_id AS VARCHAR)), 1, 13)) AS BIGINT) % 10000 < 100
