-- uses: lenient_dump
SELECT file_id, line_no,
       CASE WHEN NOT (is_path OR is_indented OR regexp_matches(text, '^  (title|group|salesrank|similar):'))
                THEN 'unknown_line'
            WHEN is_indented AND found.day = '' THEN 'bad_review'
            WHEN is_indented AND review_date IS NULL THEN 'bad_date'
            WHEN asin IS NULL THEN 'no_asin'
            WHEN line_no < asin_line AND (is_path OR is_indented OR text LIKE '  similar:%') THEN 'no_asin'
       END AS reason,
       line_text
FROM dump_line LEFT JOIN dump_product USING (file_id, record_no)
WHERE NOT regexp_matches(text, '^(Id|ASIN|  categories|  reviews):') AND reason IS NOT NULL
