"""Window functions over groups that may be too large for one task.

A window sorts each group in a single task. `with_window_columns` splits a group into ordered
chunks, evaluates the window within each chunk, and uses one summary row per chunk to carry values
across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, Window.currentRow)
FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four parts so that it can be evaluated chunk by chunk.

    `within_chunk` evaluates the function over a window of one chunk's rows. `chunk_summary`
    aggregates a chunk, given each row's sort key. `across_chunks` computes the contribution of the
    other chunks from the summary column and a window over the summaries. `combine` merges the
    results of `within_chunk` and `across_chunks`.
    """

    within_chunk: Callable[[WindowSpec], Column]
    chunk_summary: Callable[[Column], Column]
    across_chunks: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def last_non_null(value: Column) -> ChunkedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return ChunkedWindowFunction(
        lambda window: F.last(value, True).over(
            window.rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
        ),
    )


def total(amount: Column) -> ChunkedWindowFunction:
    """Compute the running total of a non-null `amount`, including the current row."""
    return ChunkedWindowFunction(
        lambda window: F.sum(amount).over(
            window.rowsBetween(*FRAME_THROUGH_CURRENT_ROW)
        ),
        lambda _: F.sum(amount),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*FRAME_BEFORE_CURRENT_ROW)
        ),
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def lag_value(value: Column) -> ChunkedWindowFunction:
    """Lag a non-null `value` by one row. The result is null in a group's first row."""
    return ChunkedWindowFunction(
        lambda window: F.lag(value).over(window),
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column) -> ChunkedWindowFunction:
    """Lead a non-null `value` by one row. The result is null in a group's last row."""
    return ChunkedWindowFunction(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
    )


def with_window_columns(
    df: DataFrame,
    window_fns: Mapping[str, ChunkedWindowFunction],
    *,
    groups: Sequence[str] = (),
    chunk: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a column for each of `window_fns`, computed per group in `order`.

    `chunk` must be non-decreasing along `order`. Neither it nor the group columns may be null.
    The input is read twice, so it must be deterministic.
    """
    df = df.withColumn("_chunk", chunk)
    chunk_keys = [*groups, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    summary_window = Window.partitionBy(*groups).orderBy("_chunk")
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    carry_fns = {f"_carried_{name}": fn for name, fn in window_fns.items()}

    carry_df = (
        df.groupBy(*chunk_keys)
        .agg(
            *(fn.chunk_summary(sort_key).alias(name) for name, fn in carry_fns.items())
        )
        .withColumns(
            {
                name: fn.across_chunks(name, summary_window)
                for name, fn in carry_fns.items()
            }
        )
    )
    combined = {
        name: fn.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, fn in window_fns.items()
    }
    return (
        df.withColumns(
            {name: fn.within_chunk(chunk_window) for name, fn in window_fns.items()}
        )
        .join(carry_df, chunk_keys)
        .withColumns(combined)
        .drop("_chunk", *carry_fns)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    *,
    groups: Sequence[str] = (),
    chunk: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col`, which numbers the rows of each group consecutively from 1."""
    return with_window_columns(
        df, {output_col: total(F.lit(1))}, groups=groups, chunk=chunk, order=order
    )
