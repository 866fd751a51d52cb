-- uses: stored_catalogue
SELECT p.*,
       coalesce(s.items, []) AS similar_asins,
       coalesce(c.items, []) AS category_names,
       coalesce(r.items, []) AS reviews
FROM named_product p
LEFT JOIN (SELECT asin, list_sort(list(similar_asin)) AS items FROM product_similar GROUP BY asin) s USING (asin)
LEFT JOIN (SELECT asin, list_sort(list(category_name)) AS items FROM category_member GROUP BY asin) c USING (asin)
LEFT JOIN (SELECT asin, list_sort(list(struct_pack(review_date, customer_id, rating, votes, helpful))) AS items
           FROM review GROUP BY asin) r USING (asin)
