-- The review feed without copies and with defaults, its valid entries, and the first per key.
review_entry AS (
    SELECT DISTINCT entry_id, received_at, asin, customer_id, review_date, rating,
           coalesce(votes, CASE WHEN list_contains(omitted, 'votes') THEN 0 END) AS votes,
           coalesce(helpful, CASE WHEN list_contains(omitted, 'helpful') THEN 0 END) AS helpful
    FROM review_feed
),
valid_entry AS (
    SELECT entry_id, asin, customer_id, review_date, TRY_CAST(e.rating AS INT) AS rating,
           TRY_CAST(e.votes AS INT) AS votes, TRY_CAST(e.helpful AS INT) AS helpful
    FROM review_entry e
    WHERE asin IS NOT NULL AND customer_id IS NOT NULL AND review_date IS NOT NULL
      AND coalesce(e.rating, 1) BETWEEN 1 AND 5
      AND coalesce(e.votes, 0) BETWEEN -2147483648 AND 2147483647
      AND coalesce(e.helpful, 0) BETWEEN -2147483648 AND 2147483647
),
first_entry AS (
    SELECT * FROM valid_entry
    QUALIFY row_number() OVER (PARTITION BY asin, customer_id, review_date ORDER BY entry_id) = 1
)
