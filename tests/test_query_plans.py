"""Check that the physical plans scale to large and skewed data."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscope.ingest import audit, lenient, strict
from shelfscope.ingest.redaction import redact_dump_folder
from shelfscope.loading import removal
from shelfscope.loading.compaction import read_product
from shelfscope.operators.joins import anti_join_large, join_summary
from shelfscope.plans import analyses, dumps, estimates, reports
from shelfscope.sources.dump_files import read_dump_folder, read_dump_lines
from shelfscope.sources.scratch import materialize
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import REMOVAL_REQUESTS, REVIEW
from tests.sample_dump import TEXT, write_dump
from tests.support import extract_physical_plans, recorded_events

LAZY_JOBS = [
    reports.top_positive_reviews,
    reports.better_selling_similar,
    reports.daily_avg_rating,
    reports.top_sellers_per_group,
    reports.top_useful_categories,
    reports.top_reviewers_per_group,
    dumps.parse_reviews,
    dumps.parse_category_paths,
    analyses.category_leaders,
    analyses.review_rank_asof,
    analyses.reviewer_profiles,
    analyses.shared_review_editions,
    analyses.two_hop_alternatives,
    estimates.approx_category_reviewers,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_python_udf_cross_join_or_forced_broadcast(
    spark, folders, configure, plan_of, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Python|Cartesian|Broadcast", plan_of(job(spark, folders["sample"]))
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.top_positive_reviews,
        reports.top_sellers_per_group,
        reports.top_reviewers_per_group,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, folders, plan_of, job):
    plan = plan_of(job(spark, folders["sample"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, folders, plan_of):
    product_reviews = read_product(Warehouse(spark, folders["sample"]), REVIEW, "A1")
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin,A1)]" in plan_of(
        product_reviews
    )
    usefulness_plan = plan_of(reports.top_useful_products(spark, folders["sample"]))
    assert "ReadSchema: struct<asin:string,votes:int,helpful:int>" in usefulness_plan
    assert "TakeOrderedAndProject" in usefulness_plan


def count_column_scans(column, plan):
    return sum(
        f"{column}:" in schema for schema in re.findall(r"ReadSchema: (.*)", plan)
    )


def test_parsers_scan_text_twice_without_joins(spark, folders, plan_of):
    lines = read_dump_lines(spark, folders["sample"])
    parsed_dfs = [
        lenient.parse(lines).entries,
        strict.parse(lines).entries,
        audit.dropped_lines(lines),
    ]
    for plan in map(plan_of, parsed_dfs):
        assert count_column_scans("line_text", plan) == 2 and "Join" not in plan


@pytest.mark.parametrize("reading, header_scans", [(lenient, 1), (strict, 2)])
def test_loads_do_not_materialize_raw_text_and_scan_content_once(
    spark, tmp_path, configure, plan_of, reading, header_scans
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    lines = read_dump_folder(spark, write_dump(tmp_path, TEXT), reading.classify).lines
    (materialized_uri,) = lines.inputFiles()
    assert "cutomer:" not in str(
        pq.read_table(urlparse(materialized_uri).path).to_pylist()
    )
    plan = plan_of(reading.parse_classified(lines).entries)
    assert (
        count_column_scans("header", plan),
        count_column_scans("content", plan),
    ) == (header_scans, 1)


@pytest.mark.parametrize("read", [lenient.record_texts, strict.nested_products])
def test_record_readers_scan_and_shuffle_once_without_materializing(
    spark, tmp_path, plan_of, read
):
    plan = plan_of(read(spark, write_dump(tmp_path, TEXT)))
    assert re.findall(r"FileScan (\w+)", plan) == ["text"]
    assert re.findall(r"\bExchange|MapInArrow", plan) == ["Exchange", "MapInArrow"]


def test_redaction_shuffles_text_twice(spark, folders, tmp_path):
    requests = Warehouse(spark, folders["awkward"]).read(REMOVAL_REQUESTS)
    with recorded_events(spark, tmp_path / "log") as events:
        redact_dump_folder(
            spark, write_dump(tmp_path / "in", TEXT), requests, f"{tmp_path}/out"
        )
    exchange_inputs = re.findall(
        r"\d\) Exchange\nInput.*", extract_physical_plans(events)[-1]
    )
    assert sum("line_text#" in columns for columns in exchange_inputs) == 1
    assert (
        sum(
            bool(re.search(r"chunk#\w+, text#", columns)) for columns in exchange_inputs
        )
        == 1
    )


def test_cascade_delete_scans_table_once_to_mark_and_once_to_rewrite(
    spark, folders, tmp_path
):
    source = Warehouse(spark, folders["awkward"])
    with recorded_events(spark, tmp_path / "log") as events:
        removal.cascade_delete(source.copy_to(), source.read(REMOVAL_REQUESTS))
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", "".join(extract_physical_plans(events))
    )
    two_parent_tables = ("review", "product_category", "product_similar")
    assert [scanned_tables.count(name) for name in two_parent_tables] == [2, 2, 2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_summary_splits_hot_key_across_tasks(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    n_rows = 120_000
    skewed_df = spark.range(n_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key", how)
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max_by("id", "count")
    )
    assert max(row[1] for row in partition_stats.collect()) < n_rows / 6


def test_small_batch_anti_join_does_not_shuffle_large_table(
    spark, folders, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    reviews = Warehouse(spark, folders["sample"]).read(REVIEW)
    plan = plan_of(anti_join_large(materialize(reviews.limit(5)), reviews, REVIEW.key))
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n(.*Filter.*\n)?.*FileScan", plan
    )


def test_tables_are_written_in_key_order(spark, folders, tmp_path):
    shuffled = Warehouse(spark, folders["sample"]).read(REVIEW).repartition(2)
    written = Warehouse(spark, str(tmp_path)).write(append={REVIEW: shuffled})[REVIEW]
    for uri in written.rows.inputFiles():
        asins = pq.read_table(Path(urlparse(uri).path))["asin"].to_pylist()
        assert asins == sorted(asins)
