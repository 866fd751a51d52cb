"""Row-level schema constraint checks. Each is true on a violation; nulls violate only NOT NULL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column constraints of the stored tables.
RATING_RANGE = (1, 5)
INT_RANGE = (-(2**31), 2**31 - 1)
MAX_LENGTHS = {
    "asin": 10,
    "similar_asin": 10,
    "title": 100,
    "group_name": 100,
    "path": 100,
}


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any of the conditions is true. The result is never null."""
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def any_null(*columns: str) -> Column:
    """Return whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def exceeds_int_range(*columns: str) -> Column:
    """Return whether any of the columns is outside the signed 32-bit integer range."""
    return any_of(~F.col(name).between(*INT_RANGE) for name in columns)


def exceeds_max_length(*columns: str) -> Column:
    """Return whether any column exceeds its maximum length in the flat layout, in code points."""
    return any_of(F.length(name) > MAX_LENGTHS[name] for name in columns)


def is_invalid_rating(column: str = "rating") -> Column:
    """Return whether the rating is outside RATING_RANGE."""
    return any_of([~F.col(column).between(*RATING_RANGE)])


def rating_if_valid() -> Column:
    """Return the rating, or null if it is out of range so that averages ignore it."""
    return F.when(F.col("rating").between(*RATING_RANGE), F.col("rating"))


def first_matching_case(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(*(F.when(condition, name) for name, condition in cases.items()))
