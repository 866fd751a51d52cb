-- uses: product_reports
SELECT * FROM negative_reviews
