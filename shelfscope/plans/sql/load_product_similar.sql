-- uses: loadable_batch
SELECT asin, similar_asin FROM batch_link EXCEPT SELECT * FROM product_similar
