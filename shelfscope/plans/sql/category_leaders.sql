-- uses: stored_catalogue
SELECT category_name, 'sellers' AS board,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY salesrank, asin) AS INT) AS place,
       asin AS item, salesrank::BIGINT AS score
FROM category_member JOIN product USING (asin)
WHERE salesrank > 0
QUALIFY place <= 10
UNION ALL
SELECT category_name, 'reviewers',
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY count(*) DESC, customer_id) AS INT) AS place,
       customer_id, count(*)
FROM category_member JOIN review USING (asin)
GROUP BY category_name, customer_id
QUALIFY place <= 10
