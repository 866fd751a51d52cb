import math

import pytest

from shelfscope.llm import queries, sql
from shelfscope.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_document_rows,
    prose,
    write_corpus,
)
from tests.support import sample_dir

SQL_BY_QUERY = {
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.top_inner_products: sql.TOP_INNER_PRODUCTS,
    queries.warc_round_trip: sql.WARC_ROUND_TRIP,
    queries.vector_codes: sql.VECTOR_CODES,
    queries.minhash_components: sql.MINHASH_COMPONENTS,
    queries.spelling_variants: sql.SPELLING_VARIANTS,
}
PER_DOCUMENT_QUERIES = [
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.jaccard_components,
    queries.personal_data,
    queries.benchmark_leaks,
]
TEXTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(8, prose(1, 40))] * 2,
    (8, prose(2, 40)),
    (None, prose(3, 40)),
]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    vectors = [
        [0.5, -0.01],
        [0.5, -0.01],
        None,
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 1.0],
    ]
    pages = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        prose(4, 300_000),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        documents=make_document_rows(TEXTS),
        labels=[(8, 1, None), (None, 0, 0), (3, None, 0)],
        benchmark=[(1, prose(1, 40)), (None, None)],
        embeddings=[
            (10 * i, v and v * 8, i % 3 or None) for i, v in enumerate(vectors * 2)
        ],
        pages=[
            (9 - i, None, html)
            for i, html in [*enumerate(pages), (4, pages[4]), (6, pages[6])]
        ]
        + [(None, "http://a.example/", pages[4])],
    )


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, awkward, job):
    def compare(data_dir):
        assert_matches_sql(job(spark, data_dir), SQL_BY_QUERY[job], data_dir)

    run_concurrently(spark, compare, [sample_dir("sf0.001"), awkward])


def test_row_count_is_preserved_with_null_and_duplicate_ids(spark, awkward):
    counts = run_concurrently(
        spark, lambda job: job(spark, awkward).toArrow().num_rows, PER_DOCUMENT_QUERIES
    )
    assert set(counts.values()) == {len(TEXTS)}


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [*SQL_BY_QUERY, *PER_DOCUMENT_QUERIES, queries.page_texts]
    counts = run_concurrently(
        spark, lambda job: job(spark, data_dir).toArrow().num_rows, jobs
    )
    assert set(counts.values()) == {0}


def test_empty_corpus_has_no_benchmark_leaks(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, prose(1, 40))])
    assert queries.benchmark_leaks(spark, data_dir).count() == 0
