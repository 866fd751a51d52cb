WITH cohort AS (
    SELECT customer_id, date_trunc('month', min(review_date))::DATE AS cohort_month
    FROM review GROUP BY customer_id
),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, review_date)::INT AS months_later,
       count(DISTINCT customer_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM review JOIN cohort USING (customer_id) JOIN size USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
