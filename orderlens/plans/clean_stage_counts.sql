-- Rows entering the cleaner and left after each stage.
WITH counts AS (
    SELECT 1 AS pos, 'input' AS stage, (SELECT count(*) FROM order_feed) AS "rows"
    UNION ALL SELECT 2, 'complete', (SELECT count(*) FROM complete_orders)
    UNION ALL SELECT 3, 'unique_order', (SELECT count(DISTINCT order_id) FROM complete_orders)
    UNION ALL SELECT 4, 'unique_payment', (SELECT count(*) FROM clean_orders))
SELECT stage, "rows", coalesce(lag("rows") OVER (ORDER BY pos) - "rows", 0) AS dropped FROM counts
