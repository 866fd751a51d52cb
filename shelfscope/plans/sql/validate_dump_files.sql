-- uses: lenient_dump
SELECT *, n_bad_ratings + n_bad_counts + n_bad_ranks = 0 AS loadable
FROM (
    SELECT file_id,
           count(asin_line) AS n_products,
           count(review_date) AS n_reviews,
           count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS n_bad_ratings,
           count(*) FILTER (greatest(votes, helpful) > 2147483647) AS n_bad_counts,
           count(*) FILTER (salesrank NOT BETWEEN -2147483648 AND 2147483647) AS n_bad_ranks
    FROM (SELECT file_id FROM dump_lines
          UNION ALL BY NAME SELECT * FROM dump_product
          UNION ALL BY NAME SELECT * FROM dump_review)
    GROUP BY file_id
)
