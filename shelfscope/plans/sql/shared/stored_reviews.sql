-- The reports count the stored reviews.
counted_review AS (SELECT * FROM review)
