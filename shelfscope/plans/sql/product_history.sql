-- uses: crawls
WITH version AS (
    SELECT * FROM crawl
    QUALIFY struct_pack(title, salesrank, group_name) IS DISTINCT FROM
            lag(struct_pack(title, salesrank, group_name)) OVER (PARTITION BY asin ORDER BY crawled_at)
)
SELECT asin, CAST(row_number() OVER timeline AS INT) AS version_no, title, salesrank, group_name,
       crawled_at AS valid_from, lead(crawled_at) OVER timeline AS valid_to
FROM version
WINDOW timeline AS (PARTITION BY asin ORDER BY crawled_at)
