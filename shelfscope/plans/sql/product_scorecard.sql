-- uses: stored_catalogue
WITH reviewed AS (
    SELECT asin, count(*) AS n_reviews, count(DISTINCT customer_id) AS n_reviewers,
           avg(rating) AS avg_rating,
           avg(CASE WHEN votes > 0 THEN helpful / votes ELSE 0 END) AS avg_usefulness,
           min(review_date) AS first_review, max(review_date) AS last_review
    FROM review GROUP BY asin
)
SELECT asin, group_name, salesrank,
       coalesce(n_reviews, 0) AS n_reviews, coalesce(n_reviewers, 0) AS n_reviewers,
       avg_rating, avg_usefulness, first_review, last_review,
       (SELECT count(*) FROM product_category c WHERE c.asin = p.asin) AS n_categories,
       (SELECT count(*) FROM product_similar s WHERE s.asin = p.asin) AS n_links_out,
       (SELECT count(*) FROM product_similar s WHERE s.similar_asin = p.asin) AS n_links_in
FROM named_product p LEFT JOIN reviewed USING (asin)
