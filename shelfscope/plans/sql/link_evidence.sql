WITH link AS (SELECT DISTINCT * FROM product_similar WHERE asin <> similar_asin),
trait AS (
    SELECT asin, 'neighbour' AS kind, similar_asin AS value FROM link
    UNION SELECT similar_asin, 'neighbour', asin FROM link
    UNION SELECT asin, 'reviewer', customer_id FROM review WHERE customer_id <> 'CGUEST'
    UNION SELECT asin, 'category', category_id::VARCHAR FROM product_category
),
of_either_end AS (
    SELECT e.asin, e.similar_asin, kind, value, count(*) = 2 AS in_both
    FROM (SELECT *, unnest([asin, similar_asin]) AS one_end FROM link) e
    JOIN trait ON trait.asin = e.one_end
    GROUP BY e.asin, e.similar_asin, kind, value
)
SELECT asin, similar_asin,
       EXISTS (FROM link back WHERE back.asin = t.similar_asin AND back.similar_asin = t.asin) AS is_mutual,
       count(*) FILTER (in_both AND kind = 'neighbour') AS n_common_neighbours,
       count(*) FILTER (in_both AND kind = 'reviewer') AS n_shared_reviewers,
       avg(in_both::INT) FILTER (kind = 'category') AS category_overlap
FROM of_either_end t
GROUP BY asin, similar_asin
