-- uses: strict_dump
SELECT asin, product_id, title, group_name, salesrank
FROM strict_product
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY file_id, record_no) = 1
