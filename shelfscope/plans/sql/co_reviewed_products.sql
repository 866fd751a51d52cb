WITH audience AS (SELECT DISTINCT asin, customer_id FROM review WHERE customer_id <> 'CGUEST'),
pair AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS n_shared
    FROM audience a JOIN audience b ON a.customer_id = b.customer_id AND a.asin <> b.asin
    GROUP BY ALL
    HAVING n_shared >= 2
)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY n_shared DESC, other_asin) AS INT) AS place,
       other_asin, n_shared,
       EXISTS (FROM product_similar s WHERE s.asin = pair.asin AND s.similar_asin = other_asin) AS is_listed
FROM pair
QUALIFY place <= 10
