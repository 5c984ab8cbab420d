-- How often two values of different traits meet in the cleaned orders,
-- against how often they would by chance.
WITH traits AS (
    SELECT order_id, unnest([
        {'p': 1, 't': 'product_category', 'v': product_category},
        {'p': 2, 't': 'payment_type', 'v': payment_type},
        {'p': 3, 't': 'ecommerce_website_name', 'v': ecommerce_website_name},
        {'p': 4, 't': 'country', 'v': country},
        {'p': 5, 't': 'failure_reason', 'v': failure_reason},
        {'p': 6, 't': 'year', 'v': CAST(year(datetime) AS VARCHAR)},
        {'p': 7, 't': 'month', 'v': CAST(month(datetime) AS VARCHAR)},
        {'p': 8, 't': 'weekday', 'v': CAST(isodow(datetime) AS VARCHAR)},
        {'p': 9, 't': 'hour', 'v': CAST(hour(datetime) AS VARCHAR)}], recursive := true)
    FROM clean_orders
),
single AS (SELECT p, t, v, count(*) AS n FROM traits GROUP BY p, t, v),
met AS (
    SELECT a.p AS pa, a.v AS va, b.p AS pb, b.v AS vb, count(*) AS observed
    FROM traits a JOIN traits b ON a.order_id = b.order_id AND a.p < b.p
    GROUP BY ALL
),
cells AS (
    SELECT a.t AS trait_a, a.v AS value_a, b.t AS trait_b, b.v AS value_b, coalesce(observed, 0) AS observed,
           CAST(a.n AS DOUBLE) * b.n / total AS expected, a.n / total AS share_a, b.n / total AS share_b, total
    FROM single a JOIN single b ON a.p < b.p
    CROSS JOIN (SELECT count(*) AS total FROM clean_orders)
    LEFT JOIN met ON pa = a.p AND pb = b.p AND va IS NOT DISTINCT FROM a.v AND vb IS NOT DISTINCT FROM b.v
),
strengths AS (
    SELECT trait_a, trait_b,
           sqrt(sum((observed - expected) ** 2 / expected)
                / nullif(max(total) * (least(count(DISTINCT coalesce('=' || value_a, '')), count(DISTINCT coalesce('=' || value_b, ''))) - 1), 0)) AS strength
    FROM cells GROUP BY trait_a, trait_b
)
SELECT trait_a, value_a, trait_b, value_b, observed, expected,
       (observed - expected) / nullif(sqrt(expected * (1 - share_a) * (1 - share_b)), 0) AS z, strength
FROM cells JOIN strengths USING (trait_a, trait_b)
