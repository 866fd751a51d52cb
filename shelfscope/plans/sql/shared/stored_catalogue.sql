-- The stored tables with names in place of ids.
named_product AS (
    SELECT asin, title, salesrank, group_name FROM product LEFT JOIN product_group USING (group_id)
),
category_member AS (
    SELECT DISTINCT asin, category_name FROM product_category JOIN category USING (category_id)
),
grouped_review AS (
    SELECT review.*, group_name FROM review JOIN named_product USING (asin) WHERE group_name IS NOT NULL
)
