WITH gone_product AS (
    SELECT asin FROM product JOIN removal_requests ON target_kind = 'product' AND target_key = asin
),
gone_customer AS (
    SELECT customer_id FROM reviewer
    JOIN removal_requests ON target_kind = 'customer' AND target_key = customer_id
),
gone_category AS (
    SELECT category_id FROM category
    JOIN removal_requests ON target_kind = 'category' AND target_key = category_name
),
group_fate AS (
    SELECT group_name IN (SELECT target_key FROM removal_requests WHERE target_kind = 'group') AS asked,
           group_id IN (SELECT group_id FROM product ANTI JOIN gone_product USING (asin)) AS used
    FROM product_group
),
counted AS (
    SELECT 'product_group' AS table_name, count(*) AS n_before,
           count(*) FILTER (asked AND NOT used) AS n_removed, count(*) FILTER (asked AND used) AS n_refused
    FROM group_fate
    UNION ALL SELECT 'category', count(*), count(*) FILTER (category_id IN (FROM gone_category)), 0 FROM category
    UNION ALL SELECT 'product', count(*), count(*) FILTER (asin IN (FROM gone_product)), 0 FROM product
    UNION ALL SELECT 'reviewer', count(*), count(*) FILTER (customer_id IN (FROM gone_customer)), 0 FROM reviewer
    UNION ALL
    SELECT 'product_category', count(*),
           count(*) FILTER (asin IN (FROM gone_product) OR category_id IN (FROM gone_category)), 0
    FROM product_category
    UNION ALL
    SELECT 'product_similar', count(*),
           count(*) FILTER (asin IN (FROM gone_product) OR similar_asin IN (FROM gone_product)), 0
    FROM product_similar
    UNION ALL
    SELECT 'review', count(*),
           count(*) FILTER (asin IN (FROM gone_product) OR customer_id IN (FROM gone_customer)), 0
    FROM review
)
SELECT table_name, n_before, n_removed, n_before - n_removed AS n_after, n_refused FROM counted
