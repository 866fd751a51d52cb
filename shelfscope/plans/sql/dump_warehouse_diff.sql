-- uses: loadable_batch, stored_catalogue
SELECT * FROM (
    SELECT 'review' AS table_name, asin, customer_id, review_date,
           unnest(['rating', 'votes', 'helpful']) AS column_name,
           unnest([s.rating, s.votes, s.helpful])::VARCHAR AS stored_value,
           unnest([d.rating, d.votes, d.helpful])::VARCHAR AS dump_value
    FROM review s JOIN first_review d USING (asin, customer_id, review_date)
    UNION ALL
    SELECT 'product', asin, NULL, NULL,
           unnest(['title', 'salesrank', 'group_name']),
           unnest([s.title, s.salesrank::VARCHAR, s.group_name]),
           unnest([d.title, d.salesrank::VARCHAR, d.group_name])
    FROM named_product s JOIN first_product d USING (asin)
)
WHERE stored_value IS DISTINCT FROM dump_value
