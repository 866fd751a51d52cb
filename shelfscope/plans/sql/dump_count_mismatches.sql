-- uses: lenient_dump
WITH declared AS (
    SELECT file_id, record_no, regexp_extract(text, '[a-z]+') AS section,
           TRY_CAST(arg_max(regexp_extract(spaced, '^  (?:similar|categories|reviews: *total): *(\d*)', 1),
                            line_no) AS BIGINT) AS n_declared
    FROM dump_line
    WHERE text LIKE '  %' AND regexp_matches(spaced, '^  (similar|categories|reviews: *total):')
    GROUP BY ALL
),
counted AS (
    SELECT file_id, record_no, 'similar' AS section, count(*) AS n FROM dump_link GROUP BY ALL
    UNION ALL SELECT file_id, record_no, 'categories', count(*) FROM dump_child WHERE is_path GROUP BY ALL
    UNION ALL SELECT file_id, record_no, 'reviews', count(*) FROM dump_review GROUP BY ALL
)
SELECT file_id, record_no, asin, section, n_declared, coalesce(n, 0) AS n_found
FROM dump_product
JOIN declared USING (file_id, record_no)
LEFT JOIN counted USING (file_id, record_no, section)
WHERE n_declared <> n_found
