"""Scalar column functions for tabular features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title is the first run of ASCII letters directly followed by a dot ("Braund, Mr. Owen" -> "Mr").
TITLE_PATTERN = r"([A-Za-z]+)\."
# Titles kept as their own category; every other title, or none, is bucketed as "Rare".
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def presence_flag(c: str | Column) -> Column:
    """1 where the value is present (an empty string counts as present), else 0."""
    return _col(c).isNotNull().cast("int")


def sum_columns(cols: Sequence[str | Column], offset: int = 0) -> Column:
    """Row-wise sum of ``cols`` plus ``offset``; a missing term makes the sum missing."""
    total = F.lit(offset)
    for c in cols:
        total = total + _col(c)
    return total


def equals_flag(c: str | Column, value) -> Column:
    """1 where the value equals ``value``, else 0 (a missing value gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def extract_pattern(c: str | Column, pattern: str, group: int = 1, default: str | None = None) -> Column:
    """First match of capture ``group`` of ``pattern``; ``default`` (null by default) when none."""
    c = _col(c)
    found = F.regexp_extract(c, pattern, group)
    hit = F.when(c.rlike(pattern), found)
    return hit if default is None else F.coalesce(hit, F.lit(default))


def extract_title(name: str | Column, default: str | None = None) -> Column:
    """Title of a passenger name, case kept; ``default`` when the name has none."""
    return extract_pattern(name, TITLE_PATTERN, 1, default)


def bucket_rare(c: str | Column, keep: Sequence[str] = COMMON_TITLES, other: str = "Rare") -> Column:
    """Values on the allow-list stay; anything else, a missing value included, becomes ``other``."""
    c = _col(c)
    return F.when(c.isin(*keep), c).otherwise(F.lit(other))


def first_char(c: str | Column, default: str | None = "Unknown") -> Column:
    """First character of the value (the deck letter of a cabin); ``default`` when missing."""
    first = F.substring(_col(c), 1, 1)
    return first if default is None else F.coalesce(first, F.lit(default))


def map_encode(c: str | Column, mapping: Mapping[str, int], on_unknown: str = "error") -> Column:
    """Encode through a fixed dictionary.

    A value outside ``mapping`` raises at run time when ``on_unknown='error'``, otherwise gives null.
    A missing value stays missing.
    """
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    code = F.try_element_at(lookup, c)
    if on_unknown == "error":
        message = F.concat(F.lit("value outside the encoding map: "), c)
        return F.when(c.isNull(), F.lit(None).cast("int")).when(code.isNull(), F.raise_error(message).cast("int")).otherwise(code)
    return code


def not_in(c: str | Column, values: Sequence) -> Column:
    """Negated membership where a missing value passes (pandas ``~isin`` semantics)."""
    return ~F.coalesce(_col(c).isin(*values), F.lit(False))
