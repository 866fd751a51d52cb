"""Exact incremental top-k of running totals per group, without scanning every member's total.

Each batch appends its deltas to a ledger table without reading it. It ranks only the members in the
batch and a small buffer (`reserve`) of each group's top candidates, as in the Space-Saving
algorithm of Metwally, Agrawal and El Abbadi (2005):

- No member outside a full buffer outranks its last entry. A new member therefore enters with that
  entry's total plus its own delta, which is an upper bound and is flagged as inexact.
- While the top k entries are all exact, no upper bound outranks them, so they are the true top k.
- Once an upper bound reaches the top k, only that group is recomputed from the ledger.

The wider the gap between a group's top k and the end of its buffer, the less often it is
recomputed. A group with near-uniform totals may need to be recomputed in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import anti_join, union_all
from shelfscope.operators.partitions import compute_task_count
from shelfscope.operators.ranking import top_k
from shelfscope.sources.scratch import materialize, materialize_with_metrics
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.current_rows import RunningTotals
from shelfscope.tables import Table


class Leaderboard:
    """Ranks the `member` values in each `group` by total `amount`, breaking ties by `member`."""

    def __init__(self, name: str, group: str, member: str, amount: str):
        self._group = group
        self._member = member
        self._amount = amount
        columns = {group: "string", member: "string", amount: "bigint"}
        rank_columns = {"place": "int", "is_exact": "boolean", "capacity": "int"}
        self.ledger = RunningTotals(
            f"{name}_ledger", columns, (group, member), [(group,)]
        )
        self.reserve = Table(
            f"{name}_reserve", columns | rank_columns, key=(group, "place")
        )
        self.tables = [self.ledger.table, self.reserve]

    def _foremost(self, totals: DataFrame, capacity: int) -> DataFrame:
        ranked = top_k(
            totals, [self._group], [F.desc(self._amount), self._member], capacity
        )
        return self.reserve.conform(ranked.withColumn("capacity", F.lit(capacity)))

    def _bounds(self, buffer: DataFrame, deltas: DataFrame, capacity: int) -> DataFrame:
        """Compute exact totals or upper bounds. Rows buffered at a different capacity count as bounds."""
        amount = F.col(self._amount)
        is_exact = F.col("is_exact")
        cutoffs = buffer.filter("place = capacity").select(
            self._group, amount.alias("ceiling")
        )
        stays_exact = F.bool_and(is_exact & (F.col("capacity") == capacity))
        max_prior_total = F.zeroifnull(F.when(is_exact.isNull(), F.col("ceiling")))
        n_tasks = compute_task_count(
            deltas.sparkSession, buffer.count() + deltas.count()
        )
        return (
            union_all([buffer, deltas])
            .repartition(n_tasks, self._group, self._member)
            .groupBy(self._group, self._member)
            .agg(F.sum(amount).alias(self._amount), stays_exact.alias("is_exact"))
            .join(cutoffs, self._group, "left")
            .withColumn(self._amount, amount + max_prior_total)
            .withColumn("is_exact", F.coalesce(is_exact, F.isnull("ceiling")))
        )

    def add(
        self, warehouse: Warehouse, deltas: DataFrame, k: int, spare: int
    ) -> DataFrame:
        """Apply a batch of deltas and return each group's top `k` with their ranks and exact totals.

        `deltas` must have one row per group and member, with no nulls or negative amounts. The
        buffer holds `k + spare` rows per group; `spare` affects only how often a group is recomputed.
        """
        capacity = k + spare
        in_top_k = F.col("place") <= k
        needs_recompute = in_top_k & ~F.col("is_exact")
        with warehouse.change():
            deltas = self.ledger.update(warehouse, deltas)
            bounds = self._bounds(warehouse.read(self.reserve), deltas, capacity)
            buffer, metrics = materialize_with_metrics(
                self._foremost(bounds, capacity), n_doubtful=F.count_if(needs_recompute)
            )
            if metrics["n_doubtful"]:
                inexact_groups = materialize(
                    buffer.filter(needs_recompute).select(self._group).distinct()
                )
                totals = self.ledger.read(warehouse, only=inexact_groups)
                recomputed = self._foremost(
                    totals.withColumn("is_exact", F.lit(True)), capacity
                )
                buffer = union_all(
                    [anti_join(buffer, inexact_groups, [self._group]), recomputed]
                )
            result = warehouse.write(replace={self.reserve: buffer})[self.reserve]
        return result.rows.filter(in_top_k).select(
            self._group, "place", self._member, self._amount
        )
