SELECT asin, min(asin) OVER family AS family_asin, count(*) OVER family AS family_size,
       len(reviews) AS n_reviews
FROM (SELECT asin, list_sort(list(struct_pack(customer_id, review_date, rating))) AS reviews
      FROM review GROUP BY asin)
WHERE len(reviews) >= 3
WINDOW family AS (PARTITION BY reviews)
QUALIFY family_size >= 2
