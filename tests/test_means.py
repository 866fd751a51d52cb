"""Compare rounded means with reference values computed using exact fractions."""

import math
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from shelfscope.functions import means
from tests.support import frame, collect_rows

INT_MAX = 2**31 - 1


def reference_rounded_mean(values):
    if not values:
        return None
    mean = Fraction(sum(values), len(values))
    return math.floor(abs(mean) * 100 + Fraction(1, 2)) * (1 if mean > 0 else -1) / 100


def exact_usefulness(reviews):
    ratios = [
        (helpful, votes) if votes and votes > 0 else (0, 1)
        for helpful, votes in reviews
    ]
    return reference_rounded_mean(
        [Fraction(*ratio) for ratio in ratios if ratio[0] is not None]
    )


def test_mean_usefulness_is_exact_after_merging_partial_aggregates(spark):
    rng = Random(1)
    groups = [
        [(29, 200)],
        [(-29, 200)],
        [(1, 3), (2, 3), *[(5, 0)] * 5, (5, None)],
        [(-1, 3), (-2, 3), *[(0, 1)] * 6],
        [(4, 3), (-1, 3), *[(0, -1)] * 6],
        [(None, 4)],
        [(None, 4), (None, 0)],
        [(INT_MAX, 1), (INT_MAX, 2), (-INT_MAX - 1, 7)],
        [(3, 200), (1, INT_MAX), (-1, INT_MAX - 1)],
        [(3, 200), (-1, INT_MAX), (1, INT_MAX - 1)],
        *(
            [(rng.randrange(-2, 9), rng.choice([3, 6, 7, 12])) for _ in range(size)]
            for size in [2, 4, 8] * 1000
        ),
    ]
    rows = [
        (key, n % 2, *row)
        for key, group in enumerate(groups)
        for n, row in enumerate(group)
    ]
    result_df = (
        frame(spark, "key int, half int, helpful int, votes int", rows)
        .groupBy("key", "half")
        .agg(means.usefulness_total().alias("total"))
        .groupBy("key")
        .agg(means.merge_usefulness_totals("total").alias("total"))
        .select("key", means.rounded_mean_usefulness("total").alias("mean"))
    )
    assert dict(collect_rows(result_df)) == dict(
        enumerate(map(exact_usefulness, groups))
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    cases = [
        (total, count) for total in range(-60, 900, 7) for count in (0, 3, 8, 40, 200)
    ]
    mean_col = means.rounded_mean(F.col("total"), F.col("count"))
    result_df = frame(spark, "total bigint, count bigint", cases).withColumn(
        "mean", mean_col
    )
    for total, count, actual in collect_rows(result_df):
        assert actual == reference_rounded_mean([total, *[0] * (count - 1)][:count])
