"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql import functions as F

from shelfscope.plans import estimates
from shelfscope.plans.sql import with_shared_ctes
from shelfscope.sketches import distributions, reach
from shelfscope.sources.scratch import materialize
from tests.support import connect_duckdb, collect_rows, write_tables


def run_exact_query(folder, query):
    return (
        connect_duckdb(folder)
        .sql(with_shared_ctes(f"-- uses: stored_catalogue\n{query}"))
        .fetchall()
    )


def assert_close_counts(result, expected):
    """Assert that rows match exactly, apart from a tolerance on the count in the last column."""
    estimated, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (collect_rows(result), expected)
    )
    assert estimated.keys() == expected.keys()
    for key, count in expected.items():
        assert estimated[key] >= 1 and abs(estimated[key] - count) <= max(
            2, 0.05 * count
        )


def test_category_reviewers(run, any_dir):
    query = """SELECT category_name, count(*), count(DISTINCT customer_id)
               FROM review JOIN category_member USING (asin) GROUP BY ALL"""
    assert_close_counts(
        run(estimates.approx_category_reviewers, any_dir),
        run_exact_query(any_dir, query),
    )


def test_high_cardinality_estimate_is_independent_of_partitioning(spark):
    def estimate(n_partitions):
        ids = spark.range(200_000, numPartitions=n_partitions)
        reviews = ids.selectExpr(
            "id % 300 AS asin", "string(id % 90001) AS customer_id"
        )
        members = spark.range(300).selectExpr("id AS asin", "'root' AS category_name")
        return reach.estimate_category_reviewers(
            reviews, members.repartition(n_partitions)
        )

    assert_close_counts(estimate(1), [("root", 200_000, 90_001)])
    assert collect_rows(estimate(1)) == collect_rows(estimate(7))


def test_rolling_reach(run, any_dir):
    query = """
        WITH dated AS (
            SELECT *, date_trunc('month', review_date)::DATE AS month FROM grouped_review)
        SELECT m.*, count(DISTINCT customer_id)
        FROM (SELECT group_name, month, count(*) AS n FROM dated GROUP BY ALL) m
        JOIN dated ON dated.group_name = m.group_name
                  AND dated.month BETWEEN m.month - INTERVAL 11 MONTHS AND m.month
        GROUP BY ALL"""
    assert_close_counts(
        run(estimates.approx_rolling_reach, any_dir), run_exact_query(any_dir, query)
    )


def test_monthly_sketches_are_compact_and_mergeable(spark):
    def make_reviews(start, end):
        return spark.range(start, end).selectExpr(
            "'Book' AS group_name",
            "DATE '2020-03-09' AS review_date",
            "string(id) AS customer_id",
        )

    stored = materialize(reach.build_monthly_audiences(make_reviews(0, 100_000)))
    merged = reach.merge_audiences(stored, make_reviews(50_000, 150_000))
    expected = [("Book", date(2020, 3, 1), 200_000, 150_000)]
    assert_close_counts(reach.estimate_rolling_reach(merged), expected)
    assert len(merged.first().audience) < 17_000


def test_rank_quantiles(run, any_dir):
    query = """SELECT category_name, list_sort(list(salesrank))
               FROM product JOIN category_member USING (asin) WHERE salesrank > 0 GROUP BY ALL"""
    ranks = dict(run_exact_query(any_dir, query))
    result = collect_rows(run(estimates.approx_rank_quantiles, any_dir))
    expected_keys = [
        (name, percentile) for name in ranks for percentile in distributions.PERCENTILES
    ]
    assert sorted(row[:2] for row in result) == sorted(expected_keys)
    for name, percentile, n, salesrank in result:
        assert n == len(ranks[name]) and salesrank in ranks[name]
        assert bisect_left(ranks[name], salesrank) <= (percentile + 1) / 100 * n + 1
        assert bisect_right(ranks[name], salesrank) >= (percentile - 1) / 100 * n - 1


def assert_heavy_hitters(result, expected):
    exact_counts = {row[:-1]: row[-1] for row in expected}
    reported = {row[:-1]: row[-1] for row in collect_rows(result)}
    assert {
        key for key, count in exact_counts.items() if count * 1000 > key[-1]
    } <= reported.keys()
    for key, estimate in reported.items():
        assert (
            abs(estimate - exact_counts[key]) * 2000
            <= key[-1]
            <= exact_counts[key] * 2000
        )


def test_heavy_reviewers(run, any_dir):
    query = """SELECT group_name, customer_id,
                      sum(count(*)) OVER (PARTITION BY group_name), count(*)
               FROM grouped_review GROUP BY group_name, customer_id"""
    assert_heavy_hitters(
        run(estimates.approx_heavy_reviewers, any_dir), run_exact_query(any_dir, query)
    )


def test_heavy_reviewers_when_cardinality_exceeds_sketch_capacity(spark):
    repeat_customer_id = F.floor(F.sqrt(F.col("id")) / 4)
    customer_id = (
        F.when(F.col("id") % 4 == 0, -repeat_customer_id)
        .otherwise(F.col("id"))
        .cast("string")
    )
    reviews = spark.range(600_000, numPartitions=2).select(
        F.lit("Book").alias("group_name"), customer_id.alias("customer_id")
    )
    counts = reviews.groupBy(*reviews.columns).count().filter("count > 1")
    expected = counts.select(*reviews.columns, F.lit(600_000), "count")
    assert_heavy_hitters(
        distributions.find_heavy_hitter_reviewers(reviews), collect_rows(expected)
    )


def test_similar_audience_pairs_match_exact_jaccard(run, any_dir):
    query = """
        WITH audience AS (
            SELECT *, count(*) OVER (PARTITION BY asin) AS n
            FROM (SELECT DISTINCT asin, customer_id FROM review WHERE customer_id <> 'CGUEST')
            QUALIFY n >= 5)
        SELECT a.asin, b.asin, count(*) / (a.n + b.n - count(*)) AS overlap
        FROM audience a JOIN audience b ON a.customer_id = b.customer_id AND a.asin < b.asin
        GROUP BY a.asin, b.asin, a.n, b.n HAVING overlap >= 0.6"""
    expected = set(run_exact_query(any_dir, query))
    actual = collect_rows(run(estimates.approx_audience_twins, any_dir))
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)


def test_pairs_at_similarity_threshold_are_found_despite_hot_customer_key(
    spark, tmp_path
):
    n_pairs, day = 1000, date(2020, 1, 1)
    reviews = [
        (f"{pair}{side}", customer, day, 5, 0, 0)
        for pair in range(n_pairs)
        for side, members in (("a", range(7)), ("b", range(2, 9)))
        for customer in ("EVERYWHERE", *(f"{pair}-{member}" for member in members))
    ]
    actual = collect_rows(
        estimates.approx_audience_twins(spark, write_tables(tmp_path, review=reviews))
    )
    assert set(actual) <= {(f"{pair}a", f"{pair}b", 0.6) for pair in range(n_pairs)}
    assert len(actual) >= 0.98 * n_pairs
