"""Remove elements from array columns using a table of keys that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import semi_join, union_all
from shelfscope.sources.scratch import materialize


@dataclass(frozen=True)
class ArrayKeyMatcher:
    """Matches elements of the array `column`, or their `field`, against single-column `keys`."""

    column: str
    field: str | None
    keys: DataFrame

    def places(self, df: DataFrame, row_id: Column | str) -> DataFrame:
        """Return (tag, place), the row id and zero-based index of each matching element.

        Only the elements' keys take part in the join.
        """
        values = F.col(self.column)[self.field] if self.field else F.col(self.column)
        exploded = df.select(row_id, F.posexplode(values)).toDF("tag", "place", "key")
        return semi_join(exploded, self.keys.toDF("key"), ["key"]).select(
            "tag", "place"
        )


def without_items(df: DataFrame, matchers: Sequence[ArrayKeyMatcher]) -> DataFrame:
    """Return all rows, with the array elements matched by `matchers` removed.

    Other elements, including duplicates and nulls, keep their order. A null array stays null.
    """
    # Materialize immediately to keep the row ids stable.
    with_ids = cleaned = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    for column in dict.fromkeys(matcher.column for matcher in matchers):
        matches = union_all(
            matcher.places(with_ids, "_row")
            for matcher in matchers
            if matcher.column == column
        )
        removals = (
            matches.groupBy("tag").agg(F.collect_list("place")).toDF("_row", "_leaving")
        )
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(column) - 1), "_leaving"
        )
        kept_elements = F.transform(kept_indices, lambda index: F.get(column, index))
        filtered_array = F.when(F.isnull("_leaving"), F.col(column)).otherwise(
            kept_elements
        )
        cleaned = (
            cleaned.join(removals, "_row", "left")
            .withColumn(column, filtered_array)
            .drop("_leaving")
        )
    return cleaned.select(df.columns)
