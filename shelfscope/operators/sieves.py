"""Pre-filter a table with a Bloom filter before joining it to keys too numerous to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.scratch import materialize

# Below this many keys, Spark broadcasts them automatically.
MANY_KEYS = 100_000
KEYS_PER_WORD = 8
BITS_PER_KEY = 3
# Caps the broadcast bitmap at 16 MB. With more keys, more false positives reach the exact join.
MAX_WORDS = 1 << 21


def are_many(keys: DataFrame) -> bool:
    return keys.count() > MANY_KEYS


class BloomFilter:
    """A Bloom filter over `keys`. Probed DataFrames must have the same key columns and types."""

    def __init__(self, keys: DataFrame):
        n_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        self._word = F.pmod(F.xxhash64(*keys.columns), F.lit(n_words))
        offsets = (
            F.shiftright(F.hash(*keys.columns), 6 * n) for n in range(BITS_PER_KEY)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        words = keys.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._words = F.broadcast(materialize(words))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col`, which is true for every matching row and for a few false positives."""
        might_contain = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        probed = df.join(self._words, self._word == F.col("_word"), "left")
        return probed.select(*df.columns, might_contain.alias(flag_col))

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, including false positives."""
        return self.mark(df, "_passes").filter("_passes").drop("_passes")
