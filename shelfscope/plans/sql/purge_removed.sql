WITH mention(place, target_kind, target_key) AS (
    SELECT 'warehouse', 'product', asin FROM product
    UNION ALL SELECT 'warehouse', 'customer', customer_id FROM reviewer
    UNION ALL SELECT 'warehouse', 'product', asin FROM product_category
    UNION ALL SELECT 'warehouse', 'product', asin FROM product_similar
    UNION ALL SELECT 'warehouse', 'product', similar_asin FROM product_similar WHERE similar_asin <> asin
    UNION ALL SELECT 'warehouse', 'product', asin FROM review
    UNION ALL SELECT 'warehouse', 'customer', customer_id FROM review
    UNION ALL SELECT 'marketplace', 'product', asin FROM marketplace_review
    UNION ALL SELECT 'marketplace', 'customer', customer_id FROM marketplace_review
    UNION ALL SELECT 'feeds', 'product', asin FROM review_feed
    UNION ALL SELECT 'feeds', 'customer', customer_id FROM review_feed
    UNION ALL SELECT 'feeds', 'product', asin FROM product_feed
)
SELECT request_id,
       count(*) FILTER (place = 'warehouse') AS n_warehouse,
       count(*) FILTER (place = 'marketplace') AS n_marketplace,
       count(*) FILTER (place = 'feeds') AS n_feeds
FROM (SELECT DISTINCT * FROM removal_requests) AS request
LEFT JOIN mention USING (target_kind, target_key)
WHERE request.target_kind IN ('product', 'customer') AND request.target_key IS NOT NULL
GROUP BY request_id
