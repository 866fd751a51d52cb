"""DuckDB reference queries that define the expected output of some of the jobs in `queries`."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

SUBSTRING_DEDUP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead AS width, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT *, width = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER behind AS removed
    FROM starts
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT row_no, doc_id FROM texts) LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN nullif(first, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first, page_id) AS refers_to
FROM originals
"""

_LLOYD_ITERATION = """
assigned_{0} AS MATERIALIZED (
    SELECT row_no, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks_{0} USING (place)
    GROUP BY row_no, part, entry
    QUALIFY row_number() OVER (PARTITION BY row_no, part ORDER BY distance, entry) = 1
), codebooks_{1} AS MATERIALIZED (
    SELECT entry, place, coalesce(floor(avg(value))::BIGINT, any_value(centre)) AS centre
    FROM codebooks_{0}
    LEFT JOIN (FROM components JOIN assigned_{0} USING (row_no, part)) USING (entry, place)
    GROUP BY entry, place
)"""

VECTOR_CODES = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY vec_id) - 1 AS row_no, *
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len(embedding) % 16 = 0
), components AS MATERIALIZED (
    SELECT row_no, place, 16 * place // len(embedding) AS part,
           floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM vectors)
), codebooks_0 AS (
    SELECT row_no AS entry, place, value AS centre FROM components WHERE row_no < 64
), {", ".join(_LLOYD_ITERATION.format(i, i + 1) for i in range(3))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place))
        FROM codebooks_2 JOIN (FROM components WHERE row_no = 0) USING (place)) AS codebooks_sha256
FROM vectors JOIN assigned_2 USING (row_no)
GROUP BY row_no, vec_id, label
"""

MINHASH_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           if(len(words) < 2, words,
              list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
               AS shingles
    FROM texts
), postings AS MATERIALIZED (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS linked
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION SELECT linked, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM (SELECT row_no, doc_id, len(shingles) AS n_shingles FROM sets) JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
"""

SPELLING_VARIANTS = f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[a-zÀ-ÿ]+')) AS word FROM documents)
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS MATERIALIZED (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near(word, other) AS (
    SELECT one.word, two.word FROM shortened AS one JOIN shortened AS two USING (place, rest)
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), rivals AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
           max(n) AS best_n
    FROM near JOIN words ON words.word = other AND near.word <> other
    GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN rivals USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
