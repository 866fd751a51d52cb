-- uses: strict_dump
WITH kept AS (
    SELECT * FROM strict_review
    QUALIFY row_number() OVER (PARTITION BY asin, customer_id, review_date ORDER BY file_id, line_no) = 1
),
shape AS (
    SELECT node_id, count(DISTINCT asin) FILTER (child_id IS NULL) AS n_direct,
           count(DISTINCT asin) AS n_products, count(DISTINCT child_id) AS n_children
    FROM strict_step GROUP BY node_id
),
reviewed AS (
    SELECT node_id, count(review_date) AS n_reviews,
           avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM (SELECT DISTINCT node_id, asin FROM strict_step) LEFT JOIN kept USING (asin)
    GROUP BY node_id
)
SELECT * FROM shape JOIN reviewed USING (node_id)
