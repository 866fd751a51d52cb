"""Arithmetic on TIMESTAMP_NTZ columns that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_slot(timestamp_col: str, minutes: int) -> Column:
    """Return the index of the timestamp's `minutes`-wide bucket, counted from the Unix epoch."""
    epoch_day = F.unix_date(F.col(timestamp_col).cast("date")).cast("bigint")
    return F.floor(
        ((epoch_day * 24 + F.hour(timestamp_col)) * 60 + F.minute(timestamp_col))
        / minutes
    )
