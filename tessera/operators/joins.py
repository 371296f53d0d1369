"""Joins against small fitted tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


class TooManyRows(ValueError):
    """A table expected to be small has more rows than allowed."""


def collect_bounded(df: DataFrame, max_rows: int, what: str = "table") -> list:
    """Collect ``df`` to the driver, failing clearly when it holds more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRows(f"{what} has more than {max_rows} rows")
    return rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Prepare the small side of a join.

    The table is computed once and its size checked. Up to ``max_rows`` rows it comes back as a
    local relation with a broadcast hint, which also freezes the fitted values. Above that it is
    returned unhinted, so the planner falls back to a shuffle join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
