-- uses: stored_catalogue
SELECT CASE grouping(group_name, review_year, review_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'group' ELSE 'all' END AS grain,
       group_name, review_year, review_month, count(*) AS n_reviews,
       count(DISTINCT customer_id) AS n_reviewers, count(DISTINCT asin) AS n_products,
       avg(rating) AS avg_rating
FROM (SELECT *, year(review_date)::INT AS review_year, month(review_date)::INT AS review_month
      FROM grouped_review)
GROUP BY ROLLUP (group_name, review_year, review_month)
HAVING count(*) > 0
