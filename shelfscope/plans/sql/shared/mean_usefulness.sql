-- Mean usefulness of counted_review per product and category, in integers of 1e-20.
review_units AS (
    SELECT asin, CASE WHEN votes > 0 THEN helpful * 100000000000000000000 // votes ELSE 0 END AS units
    FROM counted_review
),
mean_usefulness AS (
    SELECT subject, item, count(*) AS n_reviews,
           CAST(sign(sum(units)) * (((abs(sum(units)) + count(units)) // 500000000000000000 + count(units))
                // (2 * count(units))) AS DOUBLE) / 100 AS avg_usefulness
    FROM (SELECT 'product' AS subject, asin AS item, units FROM review_units
          UNION ALL
          SELECT 'category', category_name, units FROM review_units JOIN category_member USING (asin))
    GROUP BY subject, item
)
