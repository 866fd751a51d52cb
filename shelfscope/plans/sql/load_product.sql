-- uses: loadable_batch
SELECT * EXCLUDE (file_id) FROM first_product ANTI JOIN product USING (asin)
