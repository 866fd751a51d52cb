-- uses: strict_dump
SELECT DISTINCT asin, node_id AS category_id, path AS category_path
FROM strict_step JOIN strict_category USING (node_id)
