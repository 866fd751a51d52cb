-- The four catalogue-wide reports over named_product, category_member and counted_review.
-- uses: mean_usefulness
top_sellers AS (
    SELECT group_name,
           CAST(row_number() OVER (PARTITION BY group_name ORDER BY salesrank, asin) AS INT) AS place,
           asin, title, salesrank
    FROM named_product
    WHERE salesrank > 0 AND group_name IS NOT NULL
    QUALIFY place <= 10
),
useful_products AS (
    SELECT CAST(row_number() OVER (ORDER BY avg_usefulness DESC NULLS FIRST, asin) AS INT) AS place,
           asin, title, avg_usefulness
    FROM mean_usefulness JOIN named_product ON subject = 'product' AND item = asin
    QUALIFY place <= 10
),
useful_categories AS (
    SELECT CAST(row_number() OVER (ORDER BY avg_usefulness DESC NULLS FIRST, item) AS INT) AS place,
           item AS category_name, avg_usefulness
    FROM mean_usefulness
    WHERE subject = 'category'
    QUALIFY place <= 5
),
top_reviewers AS (
    SELECT group_name,
           CAST(row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, customer_id) AS INT) AS place,
           customer_id, count(*) AS num_reviews
    FROM counted_review JOIN named_product USING (asin)
    WHERE group_name IS NOT NULL
    GROUP BY group_name, customer_id
    QUALIFY place <= 10
),
dashboard_line AS (
    SELECT 'top_sellers' AS report, group_name, place, asin AS item, title, salesrank::DOUBLE AS score
    FROM top_sellers
    UNION ALL SELECT 'useful_products', NULL, place, asin, title, avg_usefulness FROM useful_products
    UNION ALL SELECT 'useful_categories', NULL, place, category_name, NULL, avg_usefulness FROM useful_categories
    UNION ALL SELECT 'top_reviewers', group_name, place, customer_id, NULL, num_reviews FROM top_reviewers
)
