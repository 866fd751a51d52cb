-- uses: product_reports
SELECT * FROM positive_reviews
