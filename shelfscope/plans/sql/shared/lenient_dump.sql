-- The lenient reading of dump_lines. `spaced` is the line with every blank turned into a space.
dump_text AS (
    SELECT *,
           regexp_replace(line_text, '[\t-\r\x85\pZ]+$', '') AS text,
           regexp_replace(text, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced
    FROM dump_lines
),
dump_opening AS (
    SELECT *,
           text <> '' AND (starts_with(text, 'Id:')
               OR lag(text, 1, '') OVER (PARTITION BY file_id ORDER BY line_no) = '') AS opens
    FROM dump_text
),
dump_line AS MATERIALIZED (
    SELECT *,
           CAST(sum(opens::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS BIGINT) AS record_no,
           regexp_replace(text, '^[^:]*:[\t-\r\x85\pZ]*', '') AS rest,
           starts_with(ltrim(spaced), '|') AS is_path,
           starts_with(text, '    ') AND NOT is_path AS is_indented,
           regexp_extract(
               spaced,
               '(?i)(\d{4}-\d{1,2}-\d{1,2}) +cus?tomer: *([^ ]+) +rating: *(\d+) +votes: *(\d+) +helpful: *(\d+)',
               ['day', 'customer_id', 'rating', 'votes', 'helpful']) AS found,
           CASE WHEN found['day'] NOT LIKE '0000%' THEN TRY_CAST(found['day'] AS DATE) END AS review_date
    FROM dump_opening
    WHERE text <> ''
),
dump_product AS MATERIALIZED (
    SELECT file_id, record_no,
           min(line_no) FILTER (starts_with(text, 'ASIN:')) AS asin_line,
           arg_max(rest, line_no) FILTER (starts_with(text, 'ASIN:')) AS asin,
           arg_max(rest, line_no) FILTER (starts_with(text, '  title:')) AS title,
           TRY_CAST(regexp_extract(arg_max(rest, line_no) FILTER (starts_with(text, '  salesrank:')),
                                   '^[+-]?\d+$') AS BIGINT) AS salesrank,
           arg_max(rest, line_no) FILTER (starts_with(text, '  group:')) AS group_name
    FROM dump_line
    GROUP BY file_id, record_no
    HAVING asin <> ''
),
dump_child AS MATERIALIZED (
    SELECT dump_line.*, asin
    FROM dump_line JOIN dump_product USING (file_id, record_no)
    WHERE line_no > asin_line
),
dump_link AS (
    SELECT file_id, record_no, asin, unnest(regexp_extract_all(spaced, '[^ ]+')[3:]) AS similar_asin
    FROM dump_child
    WHERE starts_with(text, '  similar:')
),
dump_token AS (
    SELECT file_id, asin, unnest(regexp_extract_all(text[strpos(text, '|'):], '[^|]+')) AS token
    FROM dump_child
    WHERE is_path
),
dump_review AS (
    SELECT file_id, record_no, line_no, asin, found.customer_id, review_date,
           TRY_CAST(found.rating AS BIGINT) AS rating,
           TRY_CAST(found.votes AS BIGINT) AS votes,
           TRY_CAST(found.helpful AS BIGINT) AS helpful
    FROM dump_child
    WHERE is_indented AND review_date IS NOT NULL
)
