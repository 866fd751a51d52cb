-- The strict reading of dump_lines. `spaced` is the line with every blank turned into a space.
strict_text AS (
    SELECT file_id, line_no,
           regexp_replace(line_text, '\r$', '') AS text,
           regexp_replace(text, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced
    FROM dump_lines
),
strict_line AS MATERIALIZED (
    SELECT *,
           count(*) FILTER (spaced LIKE 'Id:%') OVER above AS record_no,
           max(line_no) FILTER (spaced LIKE '  reviews:%') OVER above
               > max(line_no) FILTER (regexp_matches(spaced, '^(Id:|  categories: +\d)')) OVER above
               AS in_reviews
    FROM strict_text
    WINDOW above AS (PARTITION BY file_id ORDER BY line_no)
),
strict_product AS MATERIALIZED (
    SELECT file_id, record_no,
           max(TRY_CAST(regexp_extract(spaced, '^Id: *(\d+) *$', 1) AS BIGINT)) AS product_id,
           arg_max(nullif(regexp_extract(spaced, '^ASIN: +([^ ]+)', 1), ''), line_no) AS asin,
           regexp_replace(arg_max(text[9:], line_no) FILTER (spaced LIKE '  title: %'),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS title,
           arg_max(nullif(regexp_extract(spaced, '^  group: +([\pL\d_]+)', 1), ''), line_no) AS group_name,
           TRY_CAST(arg_max(nullif(regexp_extract(spaced, '^  salesrank: +(\d+|NA)', 1), ''), line_no)
                    AS BIGINT) AS salesrank
    FROM strict_line
    WHERE record_no > 0
    GROUP BY file_id, record_no
    HAVING asin IS NOT NULL
),
strict_child AS MATERIALIZED (
    SELECT strict_line.*, asin FROM strict_line JOIN strict_product USING (file_id, record_no)
),
strict_link AS (
    SELECT * FROM (
        SELECT file_id, record_no, line_no, asin, words[2]::DOUBLE AS n_listed,
               unnest(words[3:]) AS similar_asin, generate_subscripts(words[3:], 1) AS word_no
        FROM (SELECT *, regexp_extract_all(spaced, '[^ ]+') AS words FROM strict_child
              WHERE regexp_matches(spaced, '^  similar: +\d+ '))
    )
    WHERE word_no <= n_listed
),
strict_piece AS (
    SELECT file_id, record_no, line_no, asin, unnest(split(text, '|')) AS piece,
           generate_subscripts(split(text, '|'), 1) AS piece_no
    FROM strict_child
    WHERE spaced LIKE '   |%'
),
strict_node AS MATERIALIZED (
    SELECT *,
           CAST(dense_rank() OVER (PARTITION BY file_id, record_no ORDER BY line_no) - 1 AS INT) AS path_no,
           CAST(row_number() OVER from_root - 1 AS INT) AS depth,
           string_agg(label, '|') OVER from_root AS path
    FROM (SELECT *, regexp_replace(piece, '(?s)\[\d+\].*', '') AS label,
                 TRY_CAST(regexp_extract(piece, '\[(\d+)\]', 1) AS BIGINT) AS node_id
          FROM strict_piece WHERE regexp_matches(piece, '\[\d+\]'))
    WINDOW from_root AS (PARTITION BY file_id, line_no ORDER BY piece_no)
),
strict_step AS (
    SELECT asin, node_id, lead(node_id) OVER (PARTITION BY file_id, line_no ORDER BY depth) AS child_id
    FROM strict_node
    WHERE node_id IS NOT NULL
),
strict_category AS (
    SELECT node_id, min(path) AS path FROM strict_node WHERE node_id IS NOT NULL GROUP BY node_id
),
strict_review AS (
    SELECT file_id, record_no, line_no, asin, found.customer_id,
           TRY_CAST(found.day AS DATE) AS review_date,
           TRY_CAST(found.rating AS BIGINT) AS rating,
           TRY_CAST(found.votes AS BIGINT) AS votes,
           TRY_CAST(found.helpful AS BIGINT) AS helpful
    FROM (SELECT *, regexp_extract(
              spaced,
              '^    (\d{4}-\d{1,2}-\d{1,2}) +cutomer: +([^ ]+) +rating: +(\d) +votes: +(\d+) +helpful: +(\d+)',
              ['day', 'customer_id', 'rating', 'votes', 'helpful']) AS found
          FROM strict_child WHERE in_reviews)
    WHERE review_date IS NOT NULL AND found.day NOT LIKE '0000%'
)
