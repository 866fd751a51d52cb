-- uses: crawls, stored_catalogue
WITH changed AS (
    SELECT asin, title, salesrank, group_name FROM latest_crawl EXCEPT SELECT * FROM named_product
)
SELECT *, CASE WHEN asin IN (SELECT asin FROM product) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM named_product ANTI JOIN changed USING (asin)
