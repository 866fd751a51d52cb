-- uses: review_entries
SELECT * EXCLUDE (entry_id)
FROM first_entry
SEMI JOIN product USING (asin)
ANTI JOIN review USING (asin, customer_id, review_date)
