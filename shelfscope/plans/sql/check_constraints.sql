WITH entry AS (SELECT DISTINCT * FROM review_feed),
crawl AS (SELECT DISTINCT * FROM product_feed),
counted(table_name, rule_name, n_violations) AS (
    SELECT 'review_feed', 'not_null', count(*) FROM entry
    WHERE asin IS NULL OR customer_id IS NULL OR review_date IS NULL
    UNION ALL
    SELECT 'review_feed', 'primary_key', count(*) - count(DISTINCT (asin, customer_id, review_date)) FROM entry
    WHERE asin IS NOT NULL AND customer_id IS NOT NULL AND review_date IS NOT NULL
    UNION ALL
    SELECT 'review_feed', 'int_range', count(*) FROM entry
    WHERE least(rating, votes, helpful) < -2147483648 OR greatest(rating, votes, helpful) > 2147483647
    UNION ALL SELECT 'review_feed', 'rating_range', count(*) FROM entry WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'review_feed', 'foreign_key', count(*) FROM entry
    WHERE (asin IS NOT NULL AND asin NOT IN (SELECT asin FROM product))
       OR (customer_id IS NOT NULL AND customer_id NOT IN (FROM reviewer))
    UNION ALL SELECT 'product_feed', 'not_null', count(*) FROM crawl WHERE asin IS NULL
    UNION ALL SELECT 'product_feed', 'primary_key', count(asin) - count(DISTINCT asin) FROM crawl
    UNION ALL
    SELECT 'product_feed', 'int_range', count(*) FROM crawl WHERE salesrank NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL SELECT 'product_feed', 'max_length', count(*) FROM crawl WHERE length(asin) > 10 OR length(title) > 100
    UNION ALL SELECT 'product', 'max_length', count(*) FROM product WHERE length(asin) > 10 OR length(title) > 100
    UNION ALL SELECT 'product', 'foreign_key', count(*) FROM product ANTI JOIN product_group USING (group_id)
    UNION ALL
    SELECT 'product_category', 'foreign_key', count(*) FROM product_category
    WHERE asin NOT IN (SELECT asin FROM product) OR category_id NOT IN (SELECT category_id FROM category)
    UNION ALL
    SELECT 'product_similar', 'foreign_key', count(*) FROM product_similar
    WHERE asin NOT IN (SELECT asin FROM product) OR similar_asin NOT IN (SELECT asin FROM product)
    UNION ALL SELECT 'review', 'rating_range', count(*) FROM review WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'review', 'foreign_key', count(*) FROM review
    WHERE asin NOT IN (SELECT asin FROM product) OR customer_id NOT IN (FROM reviewer)
)
SELECT * FROM counted
