-- uses: stored_catalogue
WITH compared AS (
    SELECT *, rating - (sum(rating) OVER everyone - sum(rating) OVER own)
                       / nullif(count(rating) OVER everyone - count(rating) OVER own, 0) AS gap
    FROM review
    WINDOW everyone AS (PARTITION BY asin), own AS (PARTITION BY asin, customer_id)
),
favourite AS (
    SELECT customer_id, group_name AS favourite_group FROM grouped_review
    GROUP BY customer_id, group_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, group_name) = 1
)
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       avg(rating) AS avg_rating, avg(gap) AS rating_gap,
       avg(CASE WHEN votes > 0 THEN helpful / votes ELSE 0 END) AS avg_usefulness, favourite_group
FROM compared LEFT JOIN favourite USING (customer_id)
GROUP BY customer_id, favourite_group
