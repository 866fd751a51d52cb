"""Mean rating and mean usefulness, rounded to two decimals without floating-point error.

Reports rank by the rounded value, and a mean such as 29/200 or (1/3 + 2/3) / 8 is an exact rounding
tie, which doubles may round either way. Means are therefore computed from integer totals. Totals
are also additive, so they can be pre-aggregated per product or carried across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratios are expanded by long division into groups of six decimal digits. Each group's sum fits in
# 64 bits for up to four trillion reviews, and four groups give the mean a precision of 1e-24.
DIGIT_GROUP_BASE = 10**6
DECIMAL_GROUPS = ("to_6_places", "to_12_places", "to_18_places", "to_24_places")
USEFULNESS_FIELDS = ("n", "whole", *DECIMAL_GROUPS)
USEFULNESS_TYPE = (
    f"struct<{', '.join(f'{name}: bigint' for name in USEFULNESS_FIELDS)}>"
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def _round_to_hundredths(
    sign: Column, half_hundredths: Column, count: Column
) -> Column:
    return F.when(
        count > 0, sign * integer_divide(half_hundredths + count, count * 2) / 100
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide an integer total by a count, rounding half away from zero to two decimals."""
    sign = F.when(total < 0, -1).otherwise(1)
    return _round_to_hundredths(sign, F.abs(total) * 200, count)


def rating_totals(rating: Column | str = "rating") -> list[Column]:
    """Return the aggregate expressions for n_reviews, n_rated and rating_sum."""
    return [
        F.count("*").alias("n_reviews"),
        F.count(rating).alias("n_rated"),
        F.coalesce(F.sum(rating), F.lit(0)).alias("rating_sum"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def mean_rating() -> Column:
    """Return the unrounded mean from the `rating_totals` columns, or null without ratings."""
    return F.try_divide("rating_sum", "n_rated")


def usefulness() -> Column:
    """Return helpful / votes: 0 unless votes is positive, otherwise null if helpful is null."""
    return F.when(F.col("votes") > 0, F.col("helpful") / F.col("votes")).otherwise(0.0)


def usefulness_total() -> Column:
    """Aggregate reviews into a struct of their count and usefulness sums per digit group."""
    has_votes = F.col("votes") > 0
    dividend = F.when(has_votes, F.col("helpful")).otherwise(0).cast("bigint")
    divisor = F.greatest("votes", F.lit(1)).cast("bigint")
    fields = [F.count(dividend).alias("n")]
    for name in ("whole", *DECIMAL_GROUPS):
        fields.append(F.sum(integer_divide(dividend, divisor)).alias(name))
        dividend = dividend % divisor * DIGIT_GROUP_BASE
    return F.struct(*fields)


def merge_usefulness_totals(total_col: str) -> Column:
    """Return an aggregate that sums a column of `usefulness_total` structs field by field."""
    return F.struct(
        *(F.sum(f"{total_col}.{name}").alias(name) for name in USEFULNESS_FIELDS)
    )


def rounded_mean_usefulness(total_col: str) -> Column:
    """Return the mean of a `usefulness_total`, rounded half away from zero to two decimals."""
    count, integer_part, *digit_groups = (
        F.col(f"{total_col}.{name}") for name in USEFULNESS_FIELDS
    )
    sign = F.when(integer_part + digit_groups[0] / DIGIT_GROUP_BASE < 0, -1).otherwise(
        1
    )
    # Propagate the carry from the least significant group. Adding 0.999...9 plus one unit in the
    # last place (ULP) per review, subtracted again below, keeps each group positive. A second ULP
    # compensates for truncation in the long division, so that exact ties round correctly.
    carry = count * 2
    for group in reversed(digit_groups):
        digits = sign * group + count * (DIGIT_GROUP_BASE - 1) + carry
        carry = integer_divide(digits, DIGIT_GROUP_BASE)
    half_hundredths = (sign * integer_part - count) * 200 + integer_divide(
        digits, DIGIT_GROUP_BASE // 200
    )
    return _round_to_hundredths(sign, half_hundredths, count)
