-- uses: product_reports
SELECT * FROM daily_rating
