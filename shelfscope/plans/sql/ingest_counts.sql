-- uses: lenient_dump
SELECT (SELECT count(*) FROM dump_product) AS n_products,
       (SELECT count(*) FROM dump_link) AS n_links,
       (SELECT count(*) FROM dump_token) AS n_tokens,
       count(*) AS n_reviews,
       count(DISTINCT customer_id) AS n_customers
FROM dump_review
