-- uses: lenient_dump, strict_dump
WITH item(is_strict, file_id, asin, part, value) AS (
    SELECT false, file_id, asin, unnest(['title', 'salesrank', 'group_name']),
           unnest([title, salesrank::VARCHAR, group_name])
    FROM dump_product
    UNION ALL
    SELECT true, file_id, asin, unnest(['title', 'salesrank', 'group_name']),
           unnest([title, salesrank::VARCHAR, group_name])
    FROM strict_product
    UNION ALL SELECT false, file_id, asin, 'link', similar_asin FROM dump_link
    UNION ALL SELECT true, file_id, asin, 'link', similar_asin FROM strict_link
    UNION ALL SELECT false, file_id, asin, 'review', review_date || ' ' || customer_id FROM dump_review
    UNION ALL SELECT true, file_id, asin, 'review', review_date || ' ' || customer_id FROM strict_review
)
SELECT file_id, asin, part, value,
       count(*) FILTER (NOT is_strict) AS n_lenient, count(*) FILTER (is_strict) AS n_strict
FROM item
GROUP BY file_id, asin, part, value
HAVING n_lenient <> n_strict
