"""String helpers that handle all Unicode whitespace; Spark's `trim` defaults to spaces only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Regex flags that make \s match any of WHITESPACE_CHARS and a dot also match Unicode line breaks.
UNICODE_REGEX_FLAGS = "(?Us)"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.trim(text, F.lit(WHITESPACE_CHARS))


def strip_left(text: Column) -> Column:
    """Remove leading whitespace."""
    return F.ltrim(text, F.lit(WHITESPACE_CHARS))


def strip_right(text: Column) -> Column:
    """Remove trailing whitespace."""
    return F.rtrim(text, F.lit(WHITESPACE_CHARS))


def words(text: Column) -> Column:
    """Split the text on whitespace into an array of words."""
    return capture_all(text, r"\S+", 0)


def matches(text: Column, pattern: str) -> Column:
    """Return whether the pattern occurs anywhere in the text."""
    return text.rlike(UNICODE_REGEX_FLAGS + pattern)


def capture(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match, or an empty string if there is none."""
    return F.regexp_extract(text, UNICODE_REGEX_FLAGS + pattern, 1)


def capture_all(text: Column, pattern: str, group: int) -> Column:
    """Extract the given capture group from every match, as an array."""
    return F.regexp_extract_all(text, F.lit(UNICODE_REGEX_FLAGS + pattern), group)


def capture_number(text: Column, pattern: str) -> Column:
    """Extract the first capture group as a bigint, or null if there is no match or it overflows."""
    return capture(text, pattern).try_cast("bigint")
