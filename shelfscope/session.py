"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Split skewed join partitions even when doing so adds a shuffle.
ADAPTIVE_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    spark = (
        SparkSession.builder.appName("shelfscope")
        .config("spark.ui.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    set_default_configs(spark, ADAPTIVE_SETTINGS)
    return spark


def set_default_configs(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings inside the `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item in a thread pool, so that small jobs share the cluster."""

    def submit(pool: ThreadPoolExecutor, item: Item):
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), item
        )

    with ThreadPoolExecutor() as pool:
        futures = {item: submit(pool, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
