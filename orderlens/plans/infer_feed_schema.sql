-- Kinds of the cells of each feed column, and the types that follow.
WITH cells AS (
    SELECT column_name, cell FROM (SELECT * EXCLUDE (src_file, loaded_at) FROM order_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
),
kinds AS (
    SELECT column_name,
        CASE WHEN cell IS NULL OR cell = '' THEN NULL
             WHEN regexp_full_match(trim(cell), '[+-]?[0-9]+') AND TRY_CAST(trim(cell) AS BIGINT) IS NOT NULL THEN 'bigint'
             WHEN regexp_full_match(trim(cell), '[+-]?[0-9]+([.][0-9]+)?') THEN 'double'
             WHEN regexp_full_match(trim(cell), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                  AND TRY_CAST(regexp_replace(replace(trim(cell), 'T', ' '), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
             WHEN lower(trim(cell)) IN ('true', 'false') THEN 'boolean'
             ELSE 'string' END AS kind
    FROM cells
),
counts AS (
    SELECT column_name, count(kind) AS cells, count_if(kind = 'bigint') AS bigints, count_if(kind = 'double') AS doubles,
           count_if(kind = 'timestamp') AS timestamps, count_if(kind = 'boolean') AS booleans, count_if(kind = 'string') AS strings,
           count(DISTINCT kind) AS n_kinds, min(kind) AS one_kind
    FROM kinds GROUP BY column_name
),
ranked AS (
    SELECT column_name, kind, rank() OVER w AS place, count(*) OVER (PARTITION BY column_name, n) AS ties
    FROM (SELECT column_name, kind, count(*) AS n FROM kinds WHERE kind IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY column_name ORDER BY n DESC)
)
SELECT column_name, cells, bigints, doubles, timestamps, booleans, strings,
       CASE WHEN n_kinds = 1 THEN one_kind WHEN cells > 0 AND bigints + doubles = cells THEN 'double' ELSE 'string' END AS strict_type,
       coalesce((SELECT max(kind) FROM ranked r WHERE r.column_name = c.column_name AND place = 1 AND ties = 1), 'string') AS likely_type
FROM counts c
