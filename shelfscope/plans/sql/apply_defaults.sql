-- uses: review_entries
SELECT * EXCLUDE (received_at) FROM review_entry
