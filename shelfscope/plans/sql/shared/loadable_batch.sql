-- What the loadable files offer, and the first offer of each product and review.
-- uses: lenient_dump
refused_file AS (
    SELECT file_id FROM dump_product WHERE salesrank NOT BETWEEN -2147483648 AND 2147483647
    UNION
    SELECT file_id FROM dump_review
    WHERE rating NOT BETWEEN 1 AND 5 OR greatest(votes, helpful) > 2147483647
),
batch_product AS (
    SELECT * REPLACE (coalesce(group_name, 'Unknown') AS group_name)
    FROM dump_product ANTI JOIN refused_file USING (file_id)
),
batch_token AS (SELECT * FROM dump_token ANTI JOIN refused_file USING (file_id)),
batch_review AS (SELECT * FROM dump_review ANTI JOIN refused_file USING (file_id)),
batch_link AS (
    SELECT * FROM dump_link ANTI JOIN refused_file USING (file_id)
    WHERE similar_asin IN (SELECT asin FROM batch_product)
),
batch_group AS (SELECT group_name FROM batch_product UNION SELECT 'Unknown'),
first_product AS (
    SELECT file_id, asin, title, TRY_CAST(salesrank AS INT) AS salesrank, group_name
    FROM batch_product
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY file_id, record_no) = 1
),
first_review AS (
    SELECT file_id, asin, customer_id, review_date, TRY_CAST(rating AS INT) AS rating,
           TRY_CAST(votes AS INT) AS votes, TRY_CAST(helpful AS INT) AS helpful
    FROM batch_review
    QUALIFY row_number() OVER (PARTITION BY asin, customer_id, review_date ORDER BY file_id, line_no) = 1
)
