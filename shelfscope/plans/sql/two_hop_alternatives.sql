-- uses: stored_links
WITH reached AS (
    SELECT asin, own_rank, similar_asin AS other_asin, salesrank, 1 AS hops FROM link
    UNION ALL
    SELECT a.asin, a.own_rank, b.similar_asin, b.salesrank, 2
    FROM link a JOIN link b ON a.similar_asin = b.asin
)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY salesrank, other_asin) AS INT) AS place,
       other_asin, salesrank, min(hops) AS hops
FROM reached
WHERE salesrank < own_rank
GROUP BY asin, other_asin, salesrank
QUALIFY place <= 10
