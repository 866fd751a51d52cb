SELECT DISTINCT asin, review_date,
       count(*) OVER same_day AS n_reviews,
       count(*) OVER (timeline RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n_prior,
       avg(rating) OVER same_day AS avg_rating,
       avg(rating) OVER (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS avg_before
FROM review
WINDOW same_day AS (PARTITION BY asin, review_date), timeline AS (PARTITION BY asin ORDER BY review_date)
QUALIFY n_reviews >= 5 AND n_reviews > n_prior
