-- uses: product_reports
SELECT * FROM better_similar
