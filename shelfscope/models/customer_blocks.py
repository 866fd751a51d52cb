"""Block-partitioned reviews for fitting product and customer effects without reshuffling them.

Reviews are partitioned by customer into *customer blocks* (the `block` column), where customer
effects are computed. Products are partitioned into *product blocks* (the `home` column). Each block
is cached as a single row of arrays. A precomputed routing table fixes the order of the products
shared by each pair of blocks, so an iteration shuffles only numeric arrays.

To avoid skew, reviews by hot-key customers are stored in the product blocks instead. Each product
block sends their sum to the customer's block as if it were one additional product.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.means import sum_columns
from shelfscope.operators.joins import union_all
from shelfscope.operators.partitions import is_hot_key, pinned, compute_task_count
from shelfscope.sources.scratch import materialize

# Each row is only a few numbers, so one block holds as many rows as this many regular tasks.
TASKS_PER_BLOCK = 2
# Key prefixes that distinguish products from hot-key customers.
PRODUCT, ACCOUNT = "p", "c"
# `slots` and `customers` have one element per review; the next three arrays have one per customer.
BLOCK_SCHEMA = """slots array<int>, customers array<int>,
    names array<string>, weights array<double>, totals array<double>,
    routes array<struct<
        home int, keys array<string>, counts array<int>, rests array<double>, pulls array<double>
    >>"""
# `places` has one element per slot (a distinct key in a customer block), the `busy_*` arrays have
# one per (product, hot-key customer) pair, and the last four arrays have one per product.
PRODUCT_BLOCK_SCHEMA = """blocks array<int>, sizes array<int>, places array<int>,
    busy_products array<int>, busy_places array<int>, busy_n array<bigint>,
    asin array<string>, n_values array<bigint>, residual array<double>, stiffness array<double>"""
ROUTING_COLUMNS = (
    "home",
    "blocks",
    "sizes",
    "places",
    "busy_products",
    "busy_places",
    "busy_n",
)
MESSAGE_SCHEMA = "home int, block int, amounts array<double>"

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_list_array(
    items: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), items
    )


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _to_single_row_table(**fields) -> pa.Table:
    return pa.table(
        {
            name: [value] if np.isscalar(value) else _to_list_array(value, [len(value)])
            for name, value in fields.items()
        }
    )


def _to_numpy_columns(*tables: pa.Table) -> SimpleNamespace:
    """Flatten each numeric list column into a single NumPy array."""
    arrays = {
        name: _flatten_lists(column).to_numpy()
        for table in tables
        for name, column in zip(table.column_names, table.columns)
        if pa.types.is_list(column.type)
        and pa.types.is_primitive(column.type.value_type)
    }
    return SimpleNamespace(**arrays)


def _sum_by_index(
    indices: np.ndarray, amounts: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(indices, amounts, min_length).astype(float, copy=False)


def _gather_by_slot(product_block: SimpleNamespace, amounts: np.ndarray) -> np.ndarray:
    key_totals = _sum_by_index(
        product_block.busy_places,
        product_block.busy_n * amounts[product_block.busy_products],
        len(amounts),
    )
    key_totals[: len(amounts)] = amounts
    return key_totals[product_block.places]


def _sum_by_product(
    product_block: SimpleNamespace, amounts: np.ndarray, n_products: int
) -> np.ndarray:
    key_totals = _sum_by_index(product_block.places, amounts, n_products)
    hot_totals = _sum_by_index(
        product_block.busy_products,
        product_block.busy_n * key_totals[product_block.busy_places],
        n_products,
    )
    return key_totals[:n_products] + hot_totals


def _build_customer_block(
    rows: pa.Table, n_product_blocks: int, mean: float, shrinkage: float
) -> pa.Table:
    customer_ids = (
        rows["customer_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    keys = rows["key"].combine_chunks().dictionary_encode()
    customer_indices = customer_ids.indices.to_numpy()
    key_indices = keys.indices.to_numpy()
    product_block_ids = np.empty(len(keys.dictionary), np.int32)
    product_block_ids[key_indices] = rows["home"].to_numpy()
    key_order = np.argsort(product_block_ids, kind="stable")
    sizes = np.bincount(product_block_ids, minlength=n_product_blocks)
    slots = np.argsort(key_order).astype(np.int32)[key_indices]

    n = rows["n"].fill_null(1).to_numpy()
    centred = rows["value"].to_numpy() - n * mean
    weights = _sum_by_index(customer_indices, n) + shrinkage
    totals = _sum_by_index(customer_indices, centred)
    non_hot_values = np.where(rows["n"].is_null().to_numpy(), centred, 0.0)
    per_slot = {
        "keys": keys.dictionary.take(key_order),
        "counts": np.bincount(slots).astype(np.int32),
        "rests": _sum_by_index(
            slots, non_hot_values - (totals / weights)[customer_indices]
        ),
        "pulls": _sum_by_index(slots, (shrinkage / weights)[customer_indices]),
    }
    routes = pa.StructArray.from_arrays(
        [
            np.arange(n_product_blocks, dtype=np.int32),
            *(_to_list_array(items, sizes) for items in per_slot.values()),
        ],
        ["home", *per_slot],
    )
    per_customer = {
        "names": customer_ids.dictionary,
        "weights": weights,
        "totals": totals,
    }
    return _to_single_row_table(
        slots=slots, customers=customer_indices, **per_customer, routes=routes
    )


def _build_product_block(rows: pa.Table, mean: float, shrinkage: float) -> pa.Table:
    routes = rows.filter(rows["block"].is_valid()).sort_by("block")
    hot_rows = rows.filter(rows["block"].is_null())
    keys = _flatten_lists(routes["keys"])
    slot_stats = _to_numpy_columns(routes)
    product_keys = keys.filter(pc.starts_with(keys, PRODUCT))
    products = pa.chunked_array([product_keys, *hot_rows["key"].chunks]).unique()
    all_keys = pa.concat_arrays([products, hot_rows["account"].unique()])
    routing = SimpleNamespace(
        blocks=routes["block"].to_numpy(),
        sizes=pc.list_value_length(routes["keys"]).to_numpy(),
        places=pc.index_in(keys, all_keys).to_numpy(),
        busy_products=pc.index_in(hot_rows["key"], all_keys).to_numpy(),
        busy_places=pc.index_in(hot_rows["account"], all_keys).to_numpy(),
        busy_n=hot_rows["n"].to_numpy(),
    )
    hot_totals = _sum_by_index(
        routing.busy_products,
        hot_rows["value"].to_numpy() - routing.busy_n * mean,
        len(products),
    )
    return _to_single_row_table(
        **vars(routing),
        asin=pc.binary_replace_slice(products, 0, len(PRODUCT), ""),
        n_values=_sum_by_product(routing, slot_stats.counts, len(products)).astype(
            np.int64
        ),
        residual=_sum_by_product(routing, slot_stats.rests, len(products)) + hot_totals,
        stiffness=_sum_by_product(routing, slot_stats.pulls, len(products)) + shrinkage,
    )


def _build_product_messages(routing: pa.Table, products: pa.Table) -> pa.Table:
    product_block = _to_numpy_columns(routing, products)
    sender = pa.repeat(routing["home"][0], len(product_block.blocks))
    amounts = _to_list_array(
        _gather_by_slot(product_block, product_block.amounts), product_block.sizes
    )
    return pa.table({"home": sender, "block": product_block.blocks, "amounts": amounts})


def _build_customer_messages(reviews: pa.Table, messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("home")
    block = _to_numpy_columns(reviews, messages)
    totals = _sum_by_index(block.customers, block.amounts[block.slots])
    effects = totals / block.weights
    sizes = pc.list_value_length(messages["amounts"]).to_numpy()
    return pa.table(
        {
            "home": messages["home"],
            "block": messages["block"],
            "amounts": _to_list_array(
                _sum_by_index(block.slots, effects[block.customers]), sizes
            ),
            "overlap": np.full(len(messages), np.sum(totals * effects)),
        }
    )


def _compute_customer_effects(reviews: pa.Table, messages: pa.Table) -> pa.Table:
    block = _to_numpy_columns(reviews, messages.sort_by("home"))
    residuals = block.totals - _sum_by_index(
        block.customers, block.amounts[block.slots]
    )
    return pa.table(
        {
            "customer_id": _flatten_lists(reviews["names"]),
            "effect": residuals / block.weights,
        }
    )


def _hash_partition_id(key: Column | str, n_partitions: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_partitions))


def _pack_partitions(
    df: DataFrame,
    partition_col: str,
    pack_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Pack the rows for each `partition_col` value into a single row.

    Uses an aggregate because, unlike `applyInArrow`, it preserves the input partitioning.
    """
    value_cols = df.drop(partition_col).columns

    @F.arrow_udf(schema)
    def aggregate(*columns: pa.Array) -> pa.StructScalar:
        return pack_fn(pa.table(list(columns), value_cols)).to_struct_array()[0]

    return (
        df.groupBy(partition_col)
        .agg(aggregate(*value_cols).alias("packed"))
        .select(partition_col, "packed.*")
    )


@dataclass(frozen=True)
class CustomerBlocks:
    """Cached customer blocks (`blocks`) and product blocks (`homes`).

    Per-product values are passed as one row per product block, in arrays aligned with its `asin`.

    A product's `residual` is the sum of its values after subtracting the mean and the optimal
    customer effects. Its `stiffness` is the shrinkage plus the residual that would remain if every
    centred value were 1.
    """

    n_blocks: int
    blocks: DataFrame
    homes: DataFrame

    def _meet(self, cached: DataFrame, incoming: DataFrame, partition_col: str):
        incoming = incoming.toDF(*incoming.columns).repartitionById(
            self.n_blocks, partition_col
        )
        return (
            cached.toDF(*cached.columns)
            .groupBy(partition_col)
            .cogroup(incoming.groupBy(partition_col))
        )

    def _in_blocks(self, products: DataFrame, amounts_col: str, *extra_cols: str):
        outgoing = products.select("home", F.col(amounts_col).alias("amounts"))
        messages = self._meet(
            self.homes.select(*ROUTING_COLUMNS), outgoing, "home"
        ).applyInArrow(_build_product_messages, MESSAGE_SCHEMA)
        reviews = self.blocks.select(
            "block", "slots", "customers", "weights", *extra_cols
        )
        return self._meet(reviews, messages, "block")

    def round_trip(
        self,
        products: DataFrame,
        amounts_col: str,
        update_fn: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Fit customer effects to the products' `amounts_col`, then update each product block.

        `update_fn` receives the product block's arrays, the sum of the fitted effects over each
        product's reviews, and the inner product of those sums with the amounts across all product
        blocks. It must return a dict of fields matching `schema`.
        """

        def update_product_block(cached: pa.Table, incoming: pa.Table) -> pa.Table:
            incoming = incoming.sort_by("block")
            product_block = _to_numpy_columns(cached, incoming)
            effect_sums = _sum_by_product(
                product_block, product_block.amounts, len(product_block.n_values)
            )
            fields = update_fn(
                product_block, effect_sums, pc.sum(incoming["overlap"]).as_py()
            )
            return _to_single_row_table(**fields).append_column("home", cached["home"])

        customer_cogroups = self._in_blocks(products, amounts_col)
        replies = customer_cogroups.applyInArrow(
            _build_customer_messages, f"{MESSAGE_SCHEMA}, overlap double"
        )
        product_blocks = self.homes.select(*ROUTING_COLUMNS, "n_values", "stiffness")
        product_cogroups = self._meet(
            product_blocks, union_all([replies, products]), "home"
        )
        return product_cogroups.applyInArrow(
            update_product_block, f"{schema}, home int"
        )

    def product_effects(self, products: DataFrame) -> DataFrame:
        """Unpack the product blocks' `effect` arrays into (asin, n_values, effect) rows."""

        def unpack(product_block: pa.Table, fitted: pa.Table) -> pa.Table:
            list_columns = {
                "asin": product_block["asin"],
                "n_values": product_block["n_values"],
                "effect": fitted["effect"],
            }
            return pa.table(
                {name: _flatten_lists(column) for name, column in list_columns.items()}
            )

        product_blocks = self.homes.select("home", "asin", "n_values")
        product_cogroups = self._meet(
            product_blocks, products.select("home", "effect"), "home"
        )
        return product_cogroups.applyInArrow(
            unpack, "asin string, n_values bigint, effect double"
        )

    def customer_effects(self, products: DataFrame) -> DataFrame:
        """Return the optimal (customer_id, effect) given the product blocks' `effect` arrays."""
        customer_cogroups = self._in_blocks(products, "effect", "names", "totals")
        return customer_cogroups.applyInArrow(
            _compute_customer_effects, "customer_id string, effect double"
        )


@contextmanager
def customer_blocks(
    values: DataFrame, n_values: int, mean: float, shrinkage: float
) -> Iterator[CustomerBlocks]:
    """Partition `n_values` rows of (asin, customer_id, value) into blocks.

    The blocks stay cached until the context exits.
    """
    n_blocks = compute_task_count(values.sparkSession, n_values / TASKS_PER_BLOCK)
    is_hot = is_hot_key(values, "customer_id", n_values, n_blocks)
    values = values.select(
        F.concat(F.lit(PRODUCT), "asin").alias("key"), "customer_id", "value"
    )
    product_block_id = _hash_partition_id("key", n_blocks)
    hot_rows = materialize(
        values.filter(is_hot)
        .groupBy("key", "customer_id")
        .agg(F.count("*").alias("n"), F.sum("value").alias("value"))
        .withColumn("home", product_block_id)
        .withColumn("account", F.concat_ws(":", F.lit(ACCOUNT), "home", "customer_id"))
    )
    hot_customers = hot_rows.groupBy(
        "home", F.col("account").alias("key"), "customer_id"
    )
    customer_rows = (
        union_all(
            [values.filter(~is_hot), hot_customers.agg(*sum_columns("n", "value"))]
        )
        .withColumn("block", _hash_partition_id("customer_id", n_blocks))
        .repartitionById(n_blocks, "block")
        .withColumn("home", F.coalesce("home", product_block_id))
    )
    packed = _pack_partitions(
        customer_rows,
        "block",
        lambda rows: _build_customer_block(rows, n_blocks, mean, shrinkage),
        BLOCK_SCHEMA,
    )
    with pinned(packed) as blocks:
        routes = blocks.select("block", F.inline("routes"))
        product_rows = union_all(
            [routes, hot_rows.drop("customer_id")]
        ).repartitionById(n_blocks, "home")
        packed = _pack_partitions(
            product_rows,
            "home",
            lambda rows: _build_product_block(rows, mean, shrinkage),
            PRODUCT_BLOCK_SCHEMA,
        )
        with pinned(packed) as product_blocks:
            yield CustomerBlocks(n_blocks, blocks, product_blocks)
