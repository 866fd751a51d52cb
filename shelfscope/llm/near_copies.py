"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Compute a signature for each text and collapse exact duplicates into one shingle *set*.
2. Treat sets that match in any band as candidates. Each LSH bucket is keyed by its smallest set id,
   the *hub*, and all buckets with the same hub form a *block*. Near duplicates therefore share a
   few blocks rather than dozens of buckets, and candidate pairs are never materialized as rows.
3. Split blocks into *tiles* that fit in a task, replicating the hub to each. Within a tile, compare
   candidate signatures batch by batch and prune a pair once the posterior rules it out.
4. Join the texts back only for sets in the remaining pairs. Verify those pairs on their exact
   shingles, unless they are already connected.
5. Repeat steps 3 and 4 across the tiles of a block, for sets not yet in the block's main component.
   Sets with too many unique shingles to match are skipped as well. A very large group of near
   duplicates or templated texts therefore takes linear work, without capping bucket sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.graph.components import connected_components
from shelfscope.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    window_starts,
)
from shelfscope.llm.frames import (
    Steps,
    hash_bucket,
    explode_range,
    materialize,
    text_key,
)
from shelfscope.llm.jaccard import shingle_sets
from shelfscope.llm.minhash import MinHashLsh
from shelfscope.llm.words import TokenizedTexts
from shelfscope.llm.workers import map_sorted_groups, with_computed_columns
from shelfscope.operators.joins import join_summary
from shelfscope.operators.ranking import first_per_key

_TASK_KEY = ["block", "low_tile", "high_tile"]
_LINK_SCHEMA = "left long, right long, n_common long, n_union long, low long, high long"


@dataclass(frozen=True)
class TileSettings:
    """Approximate tile capacity, in texts and in bytes of text. Neither affects results."""

    n_texts: int = 512
    n_bytes: int = 2 << 20

    def weight(self, text_col: str) -> Column:
        return F.greatest(F.octet_length(text_col), F.lit(self.n_bytes // self.n_texts))

    def n_tiles(self, weight: Column) -> Column:
        return F.ceil(weight / self.n_bytes).cast("int")


@dataclass(frozen=True)
class NearDuplicateResult:
    """The output of near-duplicate detection.

    `members` has one row per input row: doc_id, n_shingles, component_id and kept. `links` holds
    the edges between the distinct texts of each component, each identified by its smallest doc_id:
    left_id, right_id, n_common and n_union. `documents` is the deduplicated input.
    """

    members: DataFrame
    links: DataFrame
    documents: DataFrame


class ExactShingleSets:
    """Shingle sets for a batch of texts, dictionary-encoded rather than hashed.

    `n_shared` is the number of each set's shingles that also occur in another set in the batch.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        pad_code = len(words.vocabulary)
        padding = np.maximum(width - words.lengths, 0)
        codes = np.insert(
            words.codes.astype(np.int64),
            np.repeat(words.offsets[1:], padding),
            pad_code,
        )
        offsets, starts = window_starts(
            lengths_to_offsets(words.lengths + padding), width
        )
        shingle_ids = codes[starts]
        for shift in range(1, width):
            extended = pa.array(shingle_ids * (pad_code + 1) + codes[starts + shift])
            shingle_ids = (
                extended.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        packed_keys = np.sort(parent_indices(offsets) << 32 | shingle_ids)
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        self._offsets = run_offsets(packed_keys >> 32)
        self._shingles = packed_keys & 0xFFFFFFFF
        self._is_held = np.zeros(shingle_ids.max() + 1, bool)
        self.sizes = np.diff(self._offsets)
        is_shared = (np.bincount(self._shingles) > 1)[self._shingles]
        self.n_shared = np.add.reduceat(is_shared, self._offsets[:-1], dtype=np.int64)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at index `one` with each set in `others`."""
        shingles = self._shingles[self._offsets[one] : self._offsets[one + 1]]
        sizes = self.sizes[others]
        self._is_held[shingles] = True
        is_shared = self._is_held[
            self._shingles[concat_ranges(self._offsets[others], sizes)]
        ]
        self._is_held[shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


class _TileBatch:
    """A batch of tasks, each comparing a tile with itself or with one other tile."""

    PAIRS_AT_ONCE = 1 << 14

    def __init__(self, hashing: MinHashLsh, rows: pa.RecordBatch, tasks: np.ndarray):
        block, low_tile, high_tile, tile, self.ids, self._bands = (
            rows[name].to_numpy() for name in (*_TASK_KEY, "tile", "set_id", "bands")
        )
        self._hashing, self._is_hub = hashing, self.ids == block
        self._signatures = unpack_binary_array(rows["signature"])[1].reshape(
            len(rows), -1
        )
        self._band_values = hashing.band_values(self._signatures)
        self.labels = rows["label"].to_numpy().copy()

        tile_offsets = run_offsets(parent_indices(tasks), tile)
        next_rows = np.arange(len(rows)) + 1
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        self._first_partners = np.where(low_tile == high_tile, next_rows, tile_ends)
        self._n_partners = np.repeat(tasks[1:], np.diff(tasks)) - self._first_partners

    def _pairs(self) -> Iterator[np.ndarray]:
        chunk_offsets = run_offsets(
            lengths_to_offsets(self._n_partners)[:-1] // self.PAIRS_AT_ONCE
        )
        for start, end in pairwise(chunk_offsets):
            partner_starts = self._first_partners[start:end]
            counts = self._n_partners[start:end]
            yield np.stack(
                [
                    np.repeat(np.arange(start, end), counts),
                    concat_ranges(partner_starts, counts),
                ]
            )

    def survivors(
        self, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield chunks of unconnected candidate pairs that pass `predicate` and the Bayesian test.

        A pair can occur in many blocks, so it is only yielded in the block of its first matching
        band. Pairs that include the hub are exempt, because the hub connects the tiles of a block.
        """
        for pairs in self._pairs():
            is_candidate = np.bitwise_and(*self._bands[pairs]) != 0
            needs_check = np.not_equal(*self.labels[pairs]) & predicate(pairs)
            pairs = self._hashing.survivors(
                self._signatures, pairs[:, is_candidate & needs_check]
            )
            first_band = np.equal(*self._band_values[pairs]).argmax(1)
            belongs_to_block = (
                np.bitwise_and(*self._bands[pairs]) >> first_band & 1 == 1
            )
            yield pairs[:, belongs_to_block | self._is_hub[pairs].any(0)]


def _filter_candidates(hashing: MinHashLsh, rows: pa.RecordBatch, tasks: np.ndarray):
    """Yield the rows that belong to at least one pair that passes signature filtering."""
    keep_mask = np.zeros(len(rows), bool)
    for pairs in _TileBatch(hashing, rows, tasks).survivors(
        lambda pairs: ~keep_mask[pairs].all(0)
    ):
        keep_mask[pairs] = True
    yield rows.filter(keep_mask).columns


def _verify_candidates(hashing: MinHashLsh, rows: pa.RecordBatch, tasks: np.ndarray):
    """Yield links verified by exact Jaccard similarity, each merging components `low` and `high`."""
    tiles = _TileBatch(hashing, rows, tasks)
    links = []
    ids, labels, (numerator, denominator) = (
        tiles.ids,
        tiles.labels,
        hashing.threshold.as_integer_ratio(),
    )
    _, first_rows, set_idx = np.unique(ids, return_index=True, return_inverse=True)
    sets = ExactShingleSets(rows["text"].take(first_rows), hashing.shingle_words)
    sizes = sets.sizes[set_idx]
    n_shared = sets.n_shared[set_idx]

    def can_reach_threshold(pairs: np.ndarray) -> np.ndarray:
        """Use unique shingles to rule out templated texts that signatures cannot tell apart."""
        return (denominator + numerator) * np.minimum(
            *n_shared[pairs]
        ) >= numerator * np.add(*sizes[pairs])

    for pairs in tiles.survivors(can_reach_threshold):
        for start, end in pairwise(run_offsets(pairs[0])):
            row = pairs[0, start]
            candidates = pairs[1, start:end]
            candidates = candidates[labels[candidates] != labels[row]]
            if not len(candidates):
                continue
            n_common = sets.overlaps(set_idx[row], set_idx[candidates])
            n_union = sizes[row] + sizes[candidates] - n_common
            for i in np.flatnonzero(denominator * n_common >= numerator * n_union):
                low, high = sorted((labels[row], labels[candidates[i]]))
                if low < high:
                    labels[labels == high] = low
                    links.append(
                        (
                            ids[row],
                            ids[candidates[i]],
                            n_common[i],
                            n_union[i],
                            low,
                            high,
                        )
                    )
    yield np.array(links, np.int64).reshape(-1, 6).T


def _compute_signatures(hashing: MinHashLsh, texts: pa.Array):
    offsets, shingles = shingle_sets(texts, hashing.shingle_words)
    signatures = hashing.signatures(offsets, shingles).ravel()
    return [
        np.diff(offsets),
        to_binary_array(np.arange(len(offsets)) * hashing.n_bytes, signatures),
    ]


def _block_members(sets: DataFrame, hashing: MinHashLsh) -> DataFrame:
    """Return one row per (block, set), with a `bands` bitmask of the bands that assigned it there."""
    (n_bands, width), band = hashing.bands, F.col("band")
    band_value = F.substring("signature", band * width + 1, F.lit(width))
    postings = sets.withColumn("band", explode_range(n_bands)).select(
        "set_id", "band", F.xxhash64(band, band_value).alias("bucket")
    )
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min("set_id").alias("block"), F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    band_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), band)
    ).alias("bands")
    members = (
        join_summary(postings, shared_buckets, "bucket")
        .groupBy("block", "set_id")
        .agg(band_mask)
    )
    return materialize(members.join(sets, "set_id"))


def _plan_intra_tile_tasks(members: DataFrame, split_blocks: DataFrame) -> DataFrame:
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    set_id = F.col("set_id")
    hub_tiles = F.when(set_id == F.col("block"), F.sequence(F.lit(0), n_tiles - 1))
    tile = F.explode(
        hub_tiles.otherwise(F.array(hash_bucket(n_tiles, "block", set_id)))
    )
    tiled = (
        members.join(split_blocks, "block", "left")
        .withColumn("tile", tile)
        .drop("n_tiles")
    )
    return tiled.withColumns(
        {"low_tile": tiled.tile, "high_tile": tiled.tile, "label": set_id}
    )


def _prune_isolated_sets(
    members: DataFrame, texts: DataFrame, hashing: MinHashLsh
) -> DataFrame:
    """Drop or flag sets based on how many of their shingles occur in no other row of `texts`.

    A set with too many unique shingles cannot match any other set and is dropped. A set with about
    half as many is flagged `is_distant` and cannot match another distant set.
    """

    def hash_shingles(batch: pa.Array) -> list[pa.Array]:
        return [to_list_array(*shingle_sets(batch, hashing.shingle_words))]

    numerator, denominator = hashing.threshold.as_integer_ratio()
    size = F.min("size").cast("long")
    n_shared = size - F.count("*")
    distant_sets = materialize(
        with_computed_columns(texts, ["text"], hash_shingles, "shingles array<long>")
        .select(
            "set_id",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("set_id").alias("set_id"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("set_id")
        .agg(
            (denominator * n_shared < numerator * size).alias("is_loner"),
            ((denominator + numerator) * n_shared < 2 * numerator * size).alias(
                "is_distant"
            ),
        )
        .filter("is_distant")
    )
    flagged = members.join(distant_sets, "set_id", "left").fillna(False)
    return flagged.filter("NOT is_loner").drop("is_loner")


def _plan_cross_tile_tasks(members: DataFrame, tiling: TileSettings) -> DataFrame:
    """Reassign each block's sets to tiles and plan the comparisons between those tiles.

    Tiles are numbered by category: *loose* sets (neither distant nor in the main component), then
    distant sets, then the block's main component. Loose tiles are compared with every tile. The
    others are compared only with tiles outside their own category.
    """
    weight = F.col("weight")
    distant_weight = F.col("distant")
    n_loose, n_distant, n_main = map(F.col, ("n_loose", "n_distant", "n_main"))
    main_component = F.max(F.struct(weight, "label", distant_weight))
    other_distant_weight = F.sum(distant_weight) - main_component["distant"]
    blocks = materialize(
        members.groupBy("block", "label")
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(F.when(F.col("is_distant"), weight).otherwise(0)).alias("distant"),
        )
        .groupBy("block")
        .agg(
            main_component["label"].alias("main"),
            tiling.n_tiles(main_component["weight"]).alias("n_main"),
            tiling.n_tiles(other_distant_weight).alias("n_distant"),
            tiling.n_tiles(
                F.sum(weight) - main_component["weight"] - other_distant_weight
            ).alias("n_loose"),
            F.bool_and(distant_weight == weight).alias("all_distant"),
        )
        .filter("NOT all_distant")
    )

    def by_category(
        if_main: Column, if_distant: Column, if_loose: Column | int
    ) -> Column:
        is_main = F.col("label") == F.col("main")
        is_distant = F.col("is_distant")
        return F.when(is_main, if_main).when(is_distant, if_distant).otherwise(if_loose)

    first_tile = by_category(n_loose + n_distant, n_loose, 0)
    n_skipped = by_category(n_main, n_distant, 0)
    tile = first_tile + hash_bucket(by_category(n_main, n_distant, n_loose), "set_id")
    partner_idx = F.col("nth")
    n_partners = n_loose + n_distant + n_main - n_skipped
    partner_tile = partner_idx + F.when(partner_idx >= first_tile, n_skipped).otherwise(
        0
    )
    paired = members.join(blocks, "block").filter(n_partners > 0)
    return paired.withColumn("nth", explode_range(n_partners)).select(
        *members.drop("is_distant").columns,
        tile.alias("tile"),
        F.least(tile, partner_tile).alias("low_tile"),
        F.greatest(tile, partner_tile).alias("high_tile"),
    )


def _get_representative_rows(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row from `rows` for each set, matched on the set's `key` and `first_id`.

    Joining on both columns avoids skew by spreading the duplicates of a text across tasks.
    """
    join_keys = sets.select("key", F.col("first_id").alias("doc_id"))
    return first_per_key(
        join_summary(rows, join_keys, ["key", "doc_id"], "left_semi"), ["key"], ["key"]
    )


def _links(
    tasks: DataFrame, texts: DataFrame, hashing: MinHashLsh
) -> tuple[DataFrame, int]:
    """Filter candidates by signature, verify them on text, and return the links and their count."""

    def run_stage(
        func: Callable, rows: DataFrame, schema: str
    ) -> tuple[DataFrame, int]:
        result = map_sorted_groups(
            rows, _TASK_KEY, partial(func, hashing), schema, ["tile", "set_id"]
        )
        result, metrics = steps.save(result, n_rows=F.count("*"))
        return result, metrics["n_rows"]

    steps = Steps()
    candidates, n_candidates = run_stage(
        _filter_candidates, tasks, tasks.schema.toNullable().toDDL()
    )
    if not n_candidates:
        return tasks.sparkSession.createDataFrame([], _LINK_SCHEMA).limit(0), 0
    return run_stage(
        _verify_candidates,
        candidates.join(_get_representative_rows(texts, candidates), "key"),
        _LINK_SCHEMA,
    )


def _with_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("label", "set_id"), "set_id", "left")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _find_components(
    sets: DataFrame, texts: DataFrame, hashing: MinHashLsh, tiling: TileSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the links and the connected components as (smallest set id, member set id) edges."""
    members = _block_members(sets, hashing)
    tile_counts = members.groupBy("block").agg(
        tiling.n_tiles(F.sum("weight")).alias("n_tiles")
    )
    split_blocks, metrics = Steps().save(
        tile_counts.filter("n_tiles > 1"), n_cut=F.count("*")
    )
    links, _ = _links(_plan_intra_tile_tasks(members, split_blocks), texts, hashing)
    components = connected_components(links.select("low", "high"))
    if not metrics["n_cut"]:
        return links, components

    labelled = materialize(
        _with_label(members.join(split_blocks, "block", "left_semi"), components)
    )
    block_flags = labelled.groupBy("block").agg(
        (F.min("label") < F.max("label")).alias("is_divided")
    )
    unresolved, metrics = Steps().save(
        join_summary(labelled, block_flags.filter("is_divided"), "block", "left_semi"),
        n_rows=F.count("*"),
    )
    if not metrics["n_rows"]:
        return links, components
    texts = materialize(
        _get_representative_rows(texts, unresolved).join(
            sets.select("key", "set_id"), "key"
        )
    )
    tasks = _plan_cross_tile_tasks(
        _prune_isolated_sets(unresolved, texts, hashing), tiling
    )
    cross_links, n_cross_links = _links(tasks, texts.drop("set_id"), hashing)
    if not n_cross_links:
        return links, components
    return links.union(cross_links), connected_components(
        components.union(cross_links.select("low", "high"))
    )


def _map_links_to_doc_ids(links: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        links = links.join(
            sets.select("set_id", "first_id").toDF(side, f"{side}_id"), side
        )
    low = F.least("left_id", "right_id")
    high = F.greatest("left_id", "right_id")
    doc_links = links.select(
        low.alias("left_id"), high.alias("right_id"), "n_common", "n_union"
    )
    return doc_links.distinct()


def find_near_duplicates(
    docs: DataFrame,
    hashing: MinHashLsh = MinHashLsh(),
    tiling: TileSettings = TileSettings(),
) -> NearDuplicateResult:
    """Cluster `docs` (doc_id, text) into connected components by shingle set similarity.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. A text shorter than
    the shingle width yields one shingle of all its words. A null or blank text has no shingles,
    matches nothing and is kept. The similarity threshold is inclusive. There are no false
    positives, and `hashing` determines the false negative rate.

    Each component is identified by its smallest id, and rows with that id are marked `kept`.
    Duplicate rows all appear in `members`, but only one remains in `documents`. Rows that share an
    id are evaluated on their own texts, and a component id is null only if all of its ids are null.
    Extra columns are only passed through to `documents`. Empty input produces empty results.
    """
    texts = docs.select("doc_id", text_key().alias("key"), "text")
    weighted = texts.withColumn("weight", tiling.weight("text"))
    signature_fn = partial(_compute_signatures, hashing)
    signature_schema = "n_shingles long, signature binary"
    rows = materialize(
        with_computed_columns(weighted, ["text"], signature_fn, signature_schema).drop(
            "text"
        )
    )
    shared_cols = (F.any_value(name).alias(name) for name in ("weight", "signature"))
    first_id = F.min("doc_id").alias("first_id")
    deduplicated = (
        rows.filter("n_shingles > 0").groupBy("key").agg(first_id, *shared_cols)
    )
    # Materialize immediately so that the generated ids stay stable.
    sets = materialize(
        deduplicated.withColumn("set_id", F.monotonically_increasing_id())
    )
    links, components = _find_components(sets, texts, hashing, tiling)

    labelled = materialize(
        _with_label(sets.select("set_id", "key", "first_id"), components)
    )
    component_ids = labelled.groupBy("label").agg(F.min("first_id").alias("smallest"))
    key_to_component = join_summary(labelled, component_ids, "label").select(
        "key", "smallest"
    )
    component_id = F.coalesce("smallest", "doc_id")
    members = rows.join(key_to_component, "key", "left").withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )
    full_rows = docs.select(
        "doc_id", text_key().alias("key"), F.struct("*").alias("row")
    )
    retained = join_summary(
        full_rows, members.filter("kept"), ["key", "doc_id"], "left_semi"
    )
    return NearDuplicateResult(
        members=members.select("doc_id", "n_shingles", "component_id", "kept"),
        links=_map_links_to_doc_ids(links, sets),
        documents=first_per_key(retained, ["key", "doc_id"], ["key"]).select("row.*"),
    )
