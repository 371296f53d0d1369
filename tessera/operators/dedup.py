"""Keeping the current version of keyed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``, columns and order unchanged.

    Rows equal in key and version must be identical copies. The choice is a ``max`` over a struct
    led by ``version``, so partial aggregation collapses a hot key inside each map task before the
    shuffle, and the result does not depend on the order in which rows or files are read.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in rest])).alias("_latest")
    merged = df.groupBy(*keys).agg(packed)
    return merged.select(*[F.col(c) if c in keys else F.col("_latest." + c).alias(c) for c in df.columns])


def distinct_by_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies (resent records)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def upsert_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str] | str, version: str) -> DataFrame:
    """Merge ``updates`` into ``current``: a newer version replaces a row, an older one never does."""
    return latest_per_key(current.unionByName(updates.select(*current.columns)), keys, version)
