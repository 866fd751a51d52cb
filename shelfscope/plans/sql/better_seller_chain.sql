-- uses: product_reports
WITH RECURSIVE step AS MATERIALIZED (SELECT * FROM better_similar WHERE place = 1),
walk AS (
    SELECT asin, asin AS end_asin, salesrank AS end_salesrank, 0 AS n_steps FROM product
    UNION ALL
    SELECT walk.asin, similar_asin, salesrank, n_steps + 1 FROM walk JOIN step ON step.asin = end_asin
)
SELECT * FROM walk QUALIFY n_steps = max(n_steps) OVER (PARTITION BY asin)
