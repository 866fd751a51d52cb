"""Fixtures for running small synthetic tables with the query plans used for large tables."""

from dataclasses import dataclass
from itertools import count

import pytest

from shelfscope.sources.scratch import materialize
from tests.support import recorded_events, collect_rows


@dataclass
class JobMetrics:
    """A job's output rows, total shuffle records written, and maximum read by a single task."""

    rows: list[tuple]
    n_shuffled: int
    largest_task: int


@pytest.fixture
def cost_of(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "8k",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    log_paths = (tmp_path / f"log{i}" for i in count())

    def measure(job, broadcasts=True):
        if not broadcasts:
            configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        with recorded_events(spark, next(log_paths)) as events:
            rows = collect_rows(job())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        records_written = (
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )
        records_read = (
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )
        return JobMetrics(rows, sum(records_written), max(records_read))

    return measure


@pytest.fixture
def rows_per_task(monkeypatch):
    return lambda n: monkeypatch.setattr(
        "shelfscope.operators.partitions.ROWS_PER_TASK", n
    )


@pytest.fixture
def made_up(spark):
    """Return a factory for materialized `n_rows` tables whose columns are SQL expressions of `id`."""

    def make_table(n_rows, **columns):
        select_exprs = (
            f"{expression} AS {name}" for name, expression in columns.items()
        )
        return materialize(
            spark.range(n_rows, numPartitions=2).selectExpr(*select_exprs)
        )

    return make_table


@pytest.fixture
def reviews(made_up):
    """Return a factory for unique-key reviews: round-robin products, `per_customer` per customer."""
    return lambda n_rows, n_products, per_customer: made_up(
        n_rows,
        asin=f"concat('P', id % {n_products})",
        customer_id=f"concat('C', id div {per_customer})",
        review_date=f"date_add(DATE'2020-01-01', int(id % {per_customer}))",
        rating="int(pmod(hash(id), 5) + 1)",
        votes="2",
        helpful="1",
    )
