-- uses: loadable_batch
SELECT * EXCLUDE (file_id) FROM first_review ANTI JOIN review USING (asin, customer_id, review_date)
