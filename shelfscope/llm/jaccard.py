"""Exact Jaccard similarity self-join on word n-grams, using signature trees.

1. Pruning: a text with too many shingles that occur in no other text cannot match. This filters out
   most texts, and exact duplicates are collapsed into a single set.
2. Blocking: two matching sets share one of their rarest shingles (prefix filtering, Chaudhuri et
   al., 2006). For each such shingle, a set is assigned to the *block* of the smallest set id that
   contains it, so near duplicates are concentrated in a few blocks.
3. Within-tile join: blocks are partitioned into *tiles* that fit in a task. Each tile is indexed as
   a signature tree and joined with itself.
4. Cross-tile join: the trees of different tiles are joined, unless step 3 already connected both to
   the block's *hub* set. This keeps the cost linear for very large near-duplicate clusters.

Each step prunes only pairs that cannot match or that are already connected.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.graph.components import connected_components
from shelfscope.llm.arrays import (
    chain_hashes,
    unpack_list_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    sliding_reduce,
    window_starts,
)
from shelfscope.llm.frames import (
    Steps,
    hash_bucket,
    explode_range,
    materialize,
    text_key,
)
from shelfscope.llm.signature_tree import DualTraversal, build_tree, make_leaves
from shelfscope.llm.words import TokenizedTexts
from shelfscope.llm.workers import map_groups, with_computed_columns
from shelfscope.operators.joins import join_summary
from shelfscope.operators.ranking import first_per_key

_LINK_SCHEMA = "left long, right long, n_common long, n_union long, root long"
_TASK_KEY = ["block", "low_tile", "high_tile"]


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and tile size limits for the join.

    By default, the join finds only enough links to connect each component. Set `every_link` to get
    all links between distinct texts; their number is quadratic in the component size.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    every_link: bool = False
    tile_sets: int = 512
    tile_shingles: int = 250_000

    def least_overlap(self, size_col: str) -> Column:
        """Return the minimum number of shingles a set of this size must share with a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.call_function(
            "div", F.col(size_col) * numerator + denominator - 1, F.lit(denominator)
        )


@dataclass(frozen=True)
class JaccardJoinResult:
    """Output of `jaccard_join`.

    `members` has one row per input row: doc_id, key (the text key), n_shingles, representative_id
    (the smallest id with the same text) and component_id (the smallest id in the component).
    `links` holds the edges between representatives: left_id, right_id, n_common and n_union.
    """

    members: DataFrame
    links: DataFrame


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and 64-bit hashes of each text's distinct shingles."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    padding = np.maximum(width - words.lengths, 0) * (words.lengths > 0)
    hashes = words.vocabulary_hashes()[words.codes]
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    offsets, starts = window_starts(lengths_to_offsets(words.lengths + padding), width)
    shingles = sliding_reduce(hashes, width, chain_hashes)[starts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(parent_indices(offsets), shingles)[:-1]
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices].view(
        np.int64
    )


def _sizes_and_probes(settings: JoinSettings, texts: pa.Array):
    """Return each text's set size and its probes, a hash-range sample of its shingles.

    The sampling rate is 1.5 times the fraction of shingles that may differ, clamped to [0.1, 1].
    """
    offsets, shingles = shingle_sets(texts, settings.shingle_words)
    sample_rate = min(
        max(Fraction(3, 2) * (1 - settings.threshold), Fraction(1, 10)), 1
    )
    probe_indices = np.flatnonzero(
        shingles.view(np.uint64) <= int(sample_rate * (2**64 - 1))
    )
    return [
        np.diff(offsets),
        to_list_array(np.searchsorted(probe_indices, offsets), shingles[probe_indices]),
    ]


def _find_candidate_keys(probes_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return text keys, excluding texts whose probes alone have too many unique shingles to match.

    Texts are identified by a short hash of the key (`tag`). All texts with colliding tags are kept.
    """
    tagged_df = probes_df.filter("n_shingles > 0").withColumn("tag", F.xxhash64("key"))
    unique_counts_df = (
        tagged_df.select("tag", F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("tag").alias("tag"), F.max("tag").alias("last_tag"))
        .filter("tag = last_tag")
        .groupBy("tag")
        .agg(F.count("*").alias("n_private"))
    )
    texts_df = tagged_df.groupBy("tag").agg(
        F.collect_set("key").alias("keys"), F.max("n_shingles").alias("size")
    )
    can_match = F.col("size") - F.zeroifnull("n_private") >= settings.least_overlap(
        "size"
    )
    return (
        texts_df.join(unique_counts_df, "tag", "left")
        .filter(can_match | (F.size("keys") > 1))
        .select(F.explode("keys").alias("key"))
    )


def _build_sets_with_ids(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (set_id, key, shingles), materialized immediately so the generated ids are stable."""
    sets_df = with_computed_columns(
        texts,
        ["text"],
        lambda batch: [to_list_array(*shingle_sets(batch, settings.shingle_words))],
        "shingles array<long>",
    )
    return materialize(
        sets_df.select(
            F.monotonically_increasing_id().alias("set_id"), "key", "shingles"
        )
    )


def _block_members(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per (set, block), keeping only shingles that also occur in other sets."""
    postings_df = sets_df.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles_df = (
        postings_df.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("set_id").alias("block"))
        .filter("n_holders > 1")
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("n_holders", "block", "shingle"))
    )
    prefix_length = (F.size("shared") - settings.least_overlap("size") + 1).cast("int")
    pruned_sets_df = materialize(
        join_summary(postings_df, shared_shingles_df, "shingle")
        .groupBy("set_id", "size")
        .agg(sorted_by_frequency.alias("shared"))
        .filter(prefix_length > 0)
        .select(
            "set_id",
            "size",
            F.size("shared").alias("n_shared"),
            F.col("shared.shingle").alias("shingles"),
            F.array_distinct(F.slice("shared.block", 1, prefix_length)).alias("blocks"),
        )
    )
    return pruned_sets_df.withColumn("block", F.explode("blocks")).drop("blocks")


def _n_tiles(settings: JoinSettings, condition: Column) -> Column:
    tiles_by_sets = F.count_if(condition) / settings.tile_sets
    tiles_by_shingles = (
        F.sum(F.when(condition, F.col("n_shared"))) / settings.tile_shingles
    )
    return F.ceil(F.greatest(tiles_by_sets, tiles_by_shingles)).cast("int")


def _find_task_links(
    settings: JoinSettings, task: pa.RecordBatch
) -> list[tuple[int, ...]]:
    """Find the links within a single tile or between a pair of tiles."""
    ids, sizes, labels, tiles = (
        task[name].to_pylist() for name in ("set_id", "size", "label", "tile")
    )
    task_tiles = {task["low_tile"][0].as_py(), task["high_tile"][0].as_py()}
    if set(tiles) != task_tiles:
        return []
    leaves = make_leaves(*unpack_list_array(task["shingles"]), sizes)
    trees = [
        build_tree([leaf for leaf in leaves if tiles[leaf.first] == tile])
        for tile in task_tiles
    ]
    traversal = DualTraversal(
        settings.threshold, labels, spanning=not settings.every_link
    )
    links = list(traversal.links(trees[0], trees[-1]))
    return [
        (
            ids[a],
            ids[b],
            overlap,
            sizes[a] + sizes[b] - overlap,
            ids[traversal.component(a)],
        )
        for a, b, overlap in links
    ]


def _find_batch_links(settings: JoinSettings, rows: pa.RecordBatch) -> np.ndarray:
    rows = rows.sort_by([(name, "ascending") for name in (*_TASK_KEY, "set_id")])
    task_ranges = pairwise(run_offsets(*(rows[name].to_numpy() for name in _TASK_KEY)))
    links = [
        link
        for start, end in task_ranges
        for link in _find_task_links(settings, rows[start:end])
    ]
    return np.array(links, np.int64).reshape(-1, 5).T


def _links_within_tiles(
    members_df: DataFrame, n_shingles: int, settings: JoinSettings
) -> DataFrame:
    """Self-join each tile, replicating the hub to every tile of its block.

    Small blocks are bundled into groups of roughly one tile's size.
    """
    hub_tiles = F.when(
        F.col("set_id") == F.col("hub"), F.sequence(F.lit(0), F.col("n_tiles") - 1)
    )
    tile = F.explode(
        hub_tiles.otherwise(F.array(hash_bucket(F.col("n_tiles"), "block", "set_id")))
    )
    n_bundles = 4 * n_shingles // settings.tile_shingles + 1
    tasks_df = members_df.withColumn("tile", tile).withColumns(
        {
            "low_tile": F.col("tile"),
            "high_tile": F.col("tile"),
            "label": F.col("set_id"),
            "bundle": hash_bucket(n_bundles, "block", "tile"),
        }
    )
    return map_groups(
        tasks_df, ["bundle"], partial(_find_batch_links, settings), _LINK_SCHEMA
    )


def _links_across_tiles(
    members_df: DataFrame, labels_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find links between tiles for the sets not yet connected to the hub (the `loose` column).

    Blocks are repartitioned with these sets in the first tiles, and each of those tiles is joined
    with every tile of its block.
    """
    labelled_df = _with_label(
        _with_label(members_df, labels_df, "set_id", "label"), labels_df, "hub", "hub"
    )
    is_loose = (F.col("label") != F.col("hub")) | F.lit(settings.every_link)
    labelled_df = materialize(labelled_df.withColumn("loose", is_loose))
    is_loose = F.col("loose")
    n_loose = F.col("n_loose")
    n_settled = F.col("n_settled")
    blocks_df = labelled_df.groupBy("block").agg(
        _n_tiles(settings, is_loose).alias("n_loose"),
        _n_tiles(settings, ~is_loose).alias("n_settled"),
    )
    tile = F.when(is_loose, hash_bucket(n_loose, "set_id")).otherwise(
        n_loose + hash_bucket(n_settled, "set_id")
    )
    tasks_df = (
        join_summary(labelled_df, blocks_df.filter(n_loose > 0), "block")
        .withColumn("tile", tile)
        .withColumn(
            "partner", explode_range(n_loose + F.when(is_loose, n_settled).otherwise(0))
        )
        .withColumn("low_tile", F.least("tile", "partner"))
        .withColumn("high_tile", F.greatest("tile", "partner"))
    )
    return map_groups(
        tasks_df, _TASK_KEY, partial(_find_batch_links, settings), _LINK_SCHEMA
    )


def _component_labels(links_df: DataFrame) -> DataFrame:
    """Map each linked set (`node`) to its component's minimum id (`smallest`), omitting the minimum."""
    star_edges_df = links_df.select("root", F.explode(F.array("left", "right"))).toDF(
        "low", "high"
    )
    return connected_components(star_edges_df.filter("low < high").distinct()).toDF(
        "smallest", "node"
    )


def _with_label(
    rows: DataFrame, labels_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined_df = rows.join(labels_df, F.col(node_col) == F.col("node"), "left")
    return joined_df.withColumn(output_col, F.coalesce("smallest", node_col)).drop(
        "smallest", "node"
    )


def _link_sets(
    sets_df: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the links between sets and their connected component labels."""
    members_df = _block_members(sets_df, settings)
    n_unique = F.col("size") - F.col("n_shared")
    blocks_df, block_metrics = Steps().save(
        members_df.groupBy("block")
        .agg(
            F.count("*").alias("n_sets"),
            F.sum("n_shared").alias("n_shingles"),
            _n_tiles(settings, F.lit(True)).alias("n_tiles"),
            F.min_by("set_id", F.struct(n_unique, "set_id")).alias("hub"),
        )
        .filter("n_sets > 1"),
        n_shingles=F.zeroifnull(F.sum("n_shingles")),
        n_cut=F.count_if(F.col("n_tiles") > 1),
    )
    blocks_df = blocks_df.select("block", "n_tiles", "hub")
    links_df = materialize(
        _links_within_tiles(
            members_df.join(blocks_df, "block"), block_metrics["n_shingles"], settings
        )
    )
    labels_df = _component_labels(links_df)
    if block_metrics["n_cut"]:
        multi_tile_df = members_df.join(blocks_df.filter("n_tiles > 1"), "block")
        cross_links_df, link_metrics = Steps().save(
            _links_across_tiles(multi_tile_df, labels_df, settings),
            n_links=F.count("*"),
        )
        if link_metrics["n_links"]:
            links_df = links_df.unionByName(cross_links_df)
            labels_df = _component_labels(links_df)
    return links_df, labels_df


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> JaccardJoinResult:
    """Link rows of `docs` (doc_id, text) whose shingle sets meet the Jaccard similarity threshold.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width yields one shingle of all its words. Null or blank texts have no shingles and never
    match. The threshold is inclusive. Repeated rows count as exact duplicates, rows that share an id
    are still compared by their own texts, and a null id is never chosen to label a component.
    Other columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    texts_df = docs.select("doc_id", text_key().alias("key"), "text")
    compute_probes = partial(_sizes_and_probes, settings)
    steps = Steps()
    probes_df = with_computed_columns(
        texts_df, ["text"], compute_probes, "n_shingles long, probes array<long>"
    )
    probes_df, _ = steps.save(probes_df.drop("text"))
    candidate_keys_df = materialize(_find_candidate_keys(probes_df, settings))
    rows, _ = steps.save(probes_df.drop("probes"))
    sets_df = _build_sets_with_ids(
        first_per_key(texts_df, ["key"], ["key"]).join(candidate_keys_df, "key"),
        settings,
    )
    links_df, labels_df = _link_sets(sets_df, settings)
    labelled_df = _with_label(sets_df.drop("shingles"), labels_df, "set_id", "label")
    return _build_join_result(rows, labelled_df, links_df)


def _build_join_result(
    rows: DataFrame, sets_df: DataFrame, links_df: DataFrame
) -> JaccardJoinResult:
    representatives_df = (
        rows.filter("n_shingles > 0")
        .groupBy("key")
        .agg(F.min("doc_id").alias("first_copy"))
    )
    texts_df = materialize(representatives_df.join(sets_df, "key", "left"))
    candidates_df = texts_df.filter(F.isnotnull("set_id"))
    components_df = candidates_df.groupBy("label").agg(
        F.min("first_copy").alias("first_linked")
    )
    component_ids_df = join_summary(candidates_df, components_df, "label").select(
        "key", "first_linked"
    )
    members_df = join_summary(
        rows, texts_df.join(component_ids_df, "key", "left"), "key", "left"
    ).select(
        "doc_id",
        "key",
        "n_shingles",
        F.coalesce("first_copy", "doc_id").alias("representative_id"),
        F.coalesce("first_linked", "first_copy", "doc_id").alias("component_id"),
    )
    links_df = links_df.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
        "n_common",
        "n_union",
    ).distinct()
    for side in ("left", "right"):
        links_df = links_df.join(
            candidates_df.select("set_id", "first_copy").toDF(side, f"{side}_doc"), side
        )
    links_df = links_df.select(
        F.least("left_doc", "right_doc").alias("left_id"),
        F.greatest("left_doc", "right_doc").alias("right_id"),
        "n_common",
        "n_union",
    )
    return JaccardJoinResult(members_df, links_df)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Repeated rows are deduplicated. If every id in a component is null, one row per text is kept.
    """

    def build_row_key(key: Column) -> Column:
        return F.concat_ws(":", F.hex(key), "doc_id").alias("row_key")

    members_df = jaccard_join(docs, settings).members
    canonical_df = members_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keyed_df = docs.select(build_row_key(text_key()), F.struct("*").alias("row"))
    deduplicated_df = first_per_key(keyed_df, ["row_key"], ["row_key"])
    return deduplicated_df.join(
        canonical_df.select(build_row_key(F.col("key"))), "row_key", "left_semi"
    ).select("row.*")
