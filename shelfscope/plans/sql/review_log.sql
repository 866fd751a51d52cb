-- uses: strict_dump
SELECT row_number() OVER (ORDER BY file_id, line_no) AS review_id,
       asin, customer_id, review_date, rating, votes, helpful
FROM strict_review
