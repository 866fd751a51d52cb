-- uses: stored_catalogue
WITH measured AS (
    SELECT group_name, asin, salesrank, count(rating) AS volume, sum(rating) / count(rating) AS mean
    FROM named_product JOIN review USING (asin)
    WHERE salesrank > 0 AND group_name IS NOT NULL AND rating IS NOT NULL
    GROUP BY group_name, asin, salesrank
),
-- Rank from below minus rank from above is the mid-rank, up to a shift and a scale.
ranked AS (
    SELECT group_name,
           rank() OVER (peers ORDER BY salesrank) - rank() OVER (peers ORDER BY salesrank DESC) AS by_sales,
           rank() OVER (peers ORDER BY volume) - rank() OVER (peers ORDER BY volume DESC) AS by_volume,
           rank() OVER (peers ORDER BY mean) - rank() OVER (peers ORDER BY mean DESC) AS by_rating
    FROM measured
    WINDOW peers AS (PARTITION BY group_name)
)
SELECT group_name, count(*) AS n_products,
       round(nullif(corr(by_sales, by_volume), 'NaN'), 6) AS rho_volume,
       round(nullif(corr(by_sales, by_rating), 'NaN'), 6) AS rho_rating
FROM ranked
GROUP BY group_name
