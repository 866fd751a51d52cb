-- The four reports on single products, for all products.
-- uses: stored_links
positive_reviews AS (
    SELECT asin,
           CAST(row_number() OVER (PARTITION BY asin ORDER BY rating DESC NULLS FIRST,
                helpful DESC NULLS FIRST, review_date, customer_id) AS INT) AS place,
           review_date, customer_id, rating, votes, helpful
    FROM review
    QUALIFY place <= 5
),
negative_reviews AS (
    SELECT asin,
           CAST(row_number() OVER (PARTITION BY asin ORDER BY rating NULLS LAST,
                helpful DESC NULLS FIRST, review_date, customer_id) AS INT) AS place,
           review_date, customer_id, rating, votes, helpful
    FROM review
    QUALIFY place <= 5
),
better_similar AS (
    SELECT asin,
           CAST(row_number() OVER (PARTITION BY asin ORDER BY salesrank, similar_asin) AS INT) AS place,
           similar_asin, title, salesrank
    FROM link
    WHERE salesrank < own_rank
    QUALIFY place <= 10
),
daily_rating AS (
    SELECT asin, review_date,
           CAST(sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating)) // (2 * count(rating)))
                AS DOUBLE) / 100 AS avg_rating
    FROM review
    GROUP BY asin, review_date
)
