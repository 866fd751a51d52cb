-- uses: review_entries
WITH winner AS (
    SELECT * EXCLUDE (entry_id) FROM valid_entry SEMI JOIN product USING (asin)
    QUALIFY row_number() OVER (PARTITION BY asin, customer_id, review_date ORDER BY entry_id DESC) = 1
)
SELECT w.*, CASE WHEN r.asin IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT * FROM winner EXCEPT SELECT * FROM review) w
LEFT JOIN review r USING (asin, customer_id, review_date)
