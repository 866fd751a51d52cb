-- uses: stored_catalogue
SELECT *,
       (SELECT count(*) FROM product_category c WHERE c.asin = p.asin) AS n_categories,
       (SELECT count(*) FROM product_similar s WHERE s.asin = p.asin) AS n_similar,
       (SELECT count(*) FROM review r WHERE r.asin = p.asin) AS n_reviews,
       (SELECT coalesce(sum(rating), 0)::BIGINT FROM review r WHERE r.asin = p.asin) AS rating_sum
FROM named_product p
