-- uses: crawls, review_entries
SELECT entry_id, e.asin, crawled_at, salesrank
FROM review_entry e LEFT JOIN crawl c ON c.asin = e.asin AND c.crawled_at <= e.received_at
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY crawled_at DESC) = 1
