-- uses: product_reports
SELECT report, place, review_date, item, title, score::DOUBLE AS score, votes, helpful
FROM (
    SELECT 'positive_reviews' AS report, customer_id AS item, rating AS score, * FROM positive_reviews
    UNION ALL BY NAME
    SELECT 'negative_reviews' AS report, customer_id AS item, rating AS score, * FROM negative_reviews
    UNION ALL BY NAME
    SELECT 'better_similar' AS report, similar_asin AS item, salesrank AS score, * FROM better_similar
    UNION ALL BY NAME
    SELECT 'daily_rating' AS report, avg_rating AS score, *,
           CAST(row_number() OVER (PARTITION BY asin ORDER BY review_date) AS INT) AS place
    FROM daily_rating
)
WHERE asin = '0000000108'
