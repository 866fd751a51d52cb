SELECT DISTINCT asin, review_date,
       count(*) OVER so_far AS n_to_date, avg(rating) OVER so_far AS avg_to_date,
       count(*) OVER recent AS n_30_days, avg(rating) OVER recent AS avg_30_days
FROM review
WHERE rating IS NOT NULL
WINDOW so_far AS (PARTITION BY asin ORDER BY review_date),
       recent AS (PARTITION BY asin ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)
