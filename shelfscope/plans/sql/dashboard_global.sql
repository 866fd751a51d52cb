-- uses: stored_catalogue, stored_reviews, catalogue_reports
SELECT * FROM dashboard_line
