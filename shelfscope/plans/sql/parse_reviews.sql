-- uses: lenient_dump
SELECT file_id, asin, customer_id, review_date, rating, votes, helpful FROM dump_review
