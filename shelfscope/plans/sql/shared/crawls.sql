-- The usable crawls, one per product and instant, and each product's newest.
crawl AS (
    SELECT asin, crawled_at, title, TRY_CAST(f.salesrank AS INT) AS salesrank,
           coalesce(group_name, 'Unknown') AS group_name
    FROM product_feed f
    WHERE asin IS NOT NULL AND crawled_at IS NOT NULL
      AND coalesce(f.salesrank, 0) BETWEEN -2147483648 AND 2147483647
    QUALIFY row_number() OVER (PARTITION BY asin, crawled_at ORDER BY entry_id DESC) = 1
),
latest_crawl AS (
    SELECT * FROM crawl QUALIFY row_number() OVER (PARTITION BY asin ORDER BY crawled_at DESC) = 1
)
