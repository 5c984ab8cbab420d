-- Per delivered file: rows, rows with a readable order time, rows more than
-- seven days late, and the largest delay in days.
WITH t AS (
    SELECT src_file, loaded_at,
           CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN TRY_CAST(regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' '
                              || regexp_extract(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)', 1)
                              AS TIMESTAMP) END AS ts
    FROM order_feed)
SELECT src_file, count(*) AS "rows", count(ts) AS timed_rows,
       count(*) FILTER (WHERE date_diff('microsecond', ts, loaded_at) > 7 * 86400000000) AS late_rows,
       max(date_diff('microsecond', ts, loaded_at)) / 86400000000.0 AS max_delay_days
FROM t GROUP BY src_file
