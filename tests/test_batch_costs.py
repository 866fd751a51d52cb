"""Check that the rows read by a micro-batch depend on the batch, not on the stored data volume.

Each stream first processes a history of one or ten copies of the sample tables and feeds, each
with distinct IDs. It then processes the sample feed as one batch, including late-arriving reviews.
"""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfscope.cli import STREAMS
from shelfscope.session import run_concurrently, temporary_settings
from shelfscope.sources.warehouse import UNINDEXED_BYTES_SETTING, Warehouse
from shelfscope.streaming import boards
from shelfscope.streaming.current_rows import MergeOnReadTable
from shelfscope.streaming.runner import Pace
from shelfscope.tables import REVIEW
from tests.support import assert_rows, frame, recorded_events, sample_dir

ID_COLUMNS = ("asin", "similar_asin", "customer_id")
INPUTS = {
    "dump_load": ["dumps"],
    "review_append": ["review_feed"],
    "daily_avg_rating": ["review_feed"],
    "top_sellers": ["product_feed"],
    "top_reviewers": ["review_feed"],
    "category_usefulness": ["review_feed"],
    "reviewer_sessions": ["review_feed"],
    "reviews_awaiting_product": ["review_feed", "product_feed"],
}
# Keep the top-k lists short enough that even the smaller history fills them.
OPTIONS = {"top_sellers": {"k": 2, "spare": 2}}
# Looking up a stored key reads its whole file, so keep file size constant as the tables grow.
SETTINGS = {
    UNINDEXED_BYTES_SETTING: "0",
    "spark.sql.files.maxRecordsPerFile": "1000",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
}


def write_sample_copy(name: str, copy_index: int, folder: Path) -> None:
    """Write a copy of a sample table with distinct keys and entry IDs. Copy 0 is unmodified."""
    table = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
    columns = dict(zip(table.column_names, table.columns))
    for id_column in columns.keys() & ID_COLUMNS:
        columns[id_column] = pc.binary_join_element_wise(
            columns[id_column], "x" * copy_index, ""
        )
    if "entry_id" in columns:
        columns["entry_id"] = pc.subtract(columns["entry_id"], copy_index << 32)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"{copy_index}.parquet")


def write_input_batch(input_dir: Path, copy_index: int) -> None:
    if input_dir.name != "dumps":
        return write_sample_copy(input_dir.name, copy_index, input_dir)
    lines = pq.read_table(f"{sample_dir('sf0.001')}/dump_lines.parquet").sort_by(
        "line_no"
    )
    first_file_lines = lines.filter(pc.field("file_id") == pc.min(lines["file_id"]))
    text = "\n".join(first_file_lines["line_text"].to_pylist())
    for label in ("ASIN: ", "cutomer: "):
        text = text.replace(label, label + "x" * copy_index)
    input_dir.mkdir(parents=True, exist_ok=True)
    (input_dir / f"{100 - copy_index}.txt").write_text(text, encoding="utf-8")


@pytest.fixture(scope="module")
def rows_read(spark, tmp_path_factory) -> Counter:
    """Return the total rows read by the batch's tasks, keyed by stream and history size."""
    root = tmp_path_factory.mktemp("streams")
    case_dirs = {
        f"{name} {n}": root / f"{name}-{n}" for name in INPUTS for n in (1, 10)
    }

    def run_stream(case: str, copy_indices: range) -> None:
        name, folder = case.split()[0], case_dirs[case]
        input_dirs = [folder / input_name for input_name in INPUTS[name]]
        for input_dir in input_dirs:
            for copy_index in copy_indices:
                write_input_batch(input_dir, copy_index)
        spark.sparkContext.setLocalProperty("case", case)
        warehouse = Warehouse(spark, str(folder / "tables"))
        STREAMS[name](warehouse, *map(str, input_dirs), **OPTIONS.get(name, {}))

    def backfill_history(case: str) -> None:
        copy_indices = range(int(case.split()[1]) + 1)
        for name in ("product_group", "category"):
            write_sample_copy(name, 0, case_dirs[case] / "tables" / f"{name}.parquet")
        for name in (
            "product",
            "reviewer",
            "product_category",
            "product_similar",
            "review",
        ):
            for copy_index in copy_indices:
                write_sample_copy(
                    name, copy_index, case_dirs[case] / "tables" / f"{name}.parquet"
                )
        run_stream(case, copy_indices[1:])

    with temporary_settings(spark, SETTINGS):
        run_concurrently(spark, backfill_history, case_dirs)
        with recorded_events(spark, root / "log") as events:
            run_concurrently(spark, lambda case: run_stream(case, range(1)), case_dirs)
    case_by_stage, totals = {}, Counter()
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            case_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"]["case"]
        elif metrics := event.get("Task Metrics"):
            totals[case_by_stage[event["Stage ID"]]] += metrics["Input Metrics"][
                "Records Read"
            ]
    return totals


@pytest.mark.parametrize("name", INPUTS)
def test_rows_read_stay_bounded_when_history_grows_tenfold(
    rows_read, record_property, name
):
    small = rows_read[f"{name} 1"]
    large = rows_read[f"{name} 10"]
    record_property("rows read", (small, large))
    assert 0 < large <= 1.25 * small


def test_backfill_uses_one_source_regardless_of_file_count(spark, folders, tmp_path):
    warehouse = Warehouse(spark, folders["awkward"]).copy_to(str(tmp_path / "one, two"))
    for _ in range(3):
        warehouse.write(append={REVIEW: warehouse.read(REVIEW).limit(5)})
    (tmp_path / "feed").mkdir()
    reviews = boards._read_reviews_with_backfill(
        warehouse, "probe", str(tmp_path / "feed"), Pace()
    )
    query = reviews.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    rows_per_source = [
        source["numInputRows"] for source in query.lastProgress["sources"]
    ]
    assert sorted(rows_per_source) == [0, warehouse.read(REVIEW).count()]


def test_compacting_small_updates_does_not_rewrite_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfscope.streaming.current_rows.FOLD_AFTER", 3)
    counters = MergeOnReadTable("counter", {"id": "bigint", "n": "bigint"}, key=("id",))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing([counters.table])
    counters.update(warehouse, spark.range(20_000).selectExpr("id", "0 AS n"))
    (base_path,) = warehouse.paths(counters.table)
    for change in [
        (1, 0, True),
        (2, 1, False),
        (2, 2, False),
        (3, 3, False),
        (0, 4, False),
    ]:
        counters.update(
            warehouse, frame(spark, "id long, n long, removed boolean", [change])
        )
    assert (
        warehouse.paths(counters.table)[0] == base_path
        and len(warehouse.paths(counters.table)) == 3
    )
    assert_rows(
        counters.read(warehouse).filter("id < 5"), [(0, 4), (2, 2), (3, 3), (4, 0)]
    )
