"""Find product pairs with similar audiences using MinHash LSH followed by exact verification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import semi_join
from shelfscope.operators.pairs import generate_tiled_pairs
from shelfscope.operators.sets import (
    group_identical_sets,
    probe_shared_members,
    with_pair_attributes,
)
from shelfscope.operators.sieves import BloomFilter
from shelfscope.sources.scratch import materialize
from shelfscope.views import get_product_audiences

# Bands are sliding windows of three hashes. With 64 hashes and audiences of five or more, the false
# negative rate is below 0.4% at a Jaccard similarity of 0.6, and lower for more similar pairs.
N_HASHES = 64
BAND_SIZE = 3
TAG_MASK = 0xFFFF


def _compute_lsh_buckets(audience: DataFrame, n_hashes: int) -> DataFrame:
    """Return (asin, bucket) for each band of a product's MinHash signature.

    The low bits of each minimum identify the customer it came from. A band is kept only if its
    minima come from distinct customers; otherwise one very active customer would put much of the
    catalogue into a single bucket.
    """
    customer_hash = F.col("customer")

    def min_hash(seed: int) -> Column:
        seeded_hash = F.xxhash64(customer_hash, F.lit(seed)).bitwiseAND(~TAG_MASK)
        return F.min(seeded_hash.bitwiseOR(customer_hash.bitwiseAND(TAG_MASK)))

    tags = F.array(
        *(F.col("band")[row].bitwiseAND(TAG_MASK) for row in range(BAND_SIZE))
    )
    return (
        audience.withColumn("customer", F.xxhash64("customer_id"))
        .groupBy("asin")
        .agg(F.array(*map(min_hash, range(n_hashes))).alias("signature"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.lit(n_hashes - BAND_SIZE + 1)))
        )
        .select("asin", F.slice("signature", "start", BAND_SIZE).alias("band"))
        .filter(F.size(F.array_distinct(tags)) == BAND_SIZE)
        .select("asin", F.xxhash64("band").alias("bucket"))
    )


def _find_similar_pairs(
    audience: DataFrame, sizes: DataFrame, min_overlap: float, n_hashes: int
) -> DataFrame:
    """Return (low, high, audience_overlap) for pairs that share a bucket and meet `min_overlap`.

    Few buckets contain multiple products and few products belong to a pair, so Bloom filters drop
    the rest before the shuffle.
    """
    buckets = materialize(
        _compute_lsh_buckets(semi_join(audience, sizes, ["asin"]), n_hashes)
    )
    shared_buckets = materialize(
        buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    pairs = generate_tiled_pairs(
        BloomFilter(shared_buckets).sift(buckets), "bucket", "asin"
    )
    candidates = pairs.select("low", "high").distinct()
    size_cols = ("low_size", "high_size")
    passes_size_filter = F.least(*size_cols) / F.greatest(*size_cols) >= min_overlap
    filtered_pairs = materialize(
        with_pair_attributes(candidates, sizes, "asin").filter(passes_size_filter)
    )
    asin_filter = BloomFilter(
        filtered_pairs.select(F.explode(F.array("low", "high")).alias("asin"))
    )
    intersection_size = F.count("is_shared")
    jaccard = intersection_size / (
        F.col("low_size") + F.col("high_size") - intersection_size
    )
    return (
        probe_shared_members(filtered_pairs, asin_filter.sift(audience), "asin")
        .groupBy("low", "high", *size_cols)
        .agg(jaccard.alias("audience_overlap"))
        .filter(F.col("audience_overlap") >= min_overlap)
        .drop(*size_cols)
    )


def find_similar_audiences(
    review: DataFrame,
    min_audience: int = 5,
    min_overlap: float = 0.6,
    n_hashes: int = N_HASHES,
) -> DataFrame:
    """Return (asin, other_asin, audience_overlap), where the overlap is the exact Jaccard index.

    Products with identical audiences are deduplicated to one representative before the search, so
    these pairs are always found and add no cost beyond their output rows.
    """
    audience = materialize(get_product_audiences(review))
    audience_groups = materialize(group_identical_sets(audience, "asin", min_audience))
    representatives = audience_groups.filter(F.col("asin") == F.col("family"))
    sizes = representatives.select("asin", F.col("set_size").alias("size"))
    similar_pairs = _find_similar_pairs(audience, sizes, min_overlap, n_hashes)
    asin_cols = ("low_asin", "high_asin")
    cross_group_pairs = with_pair_attributes(
        similar_pairs, audience_groups.select("family", "asin"), "family"
    ).select(
        F.least(*asin_cols).alias("asin"),
        F.greatest(*asin_cols).alias("other_asin"),
        "audience_overlap",
    )
    identical_pairs = generate_tiled_pairs(
        audience_groups.filter(F.col("family_size") > 1), "family", "asin"
    )
    return cross_group_pairs.union(identical_pairs.select("low", "high", F.lit(1.0)))
