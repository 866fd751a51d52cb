-- uses: loadable_batch
SELECT DISTINCT asin, similar_asin, similar_asin IN (SELECT asin FROM product) AS target_is_stored
FROM dump_link ANTI JOIN refused_file USING (file_id)
WHERE similar_asin NOT IN (SELECT asin FROM batch_product)
