"""Categorical encoding: label codes and one-hot columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import row_index
from tessera.operators.joins import collect_bounded, small_side

FIRST_SEEN = "first_seen"
SORTED = "sorted"
# One-hot encoding creates a column per category; above this many it refuses rather than
# building an unusably wide table.
MAX_ONE_HOT_CATEGORIES = 1000


def fit_categories(
    df: DataFrame,
    col: str,
    order: str = FIRST_SEEN,
    order_col: str | None = None,
    max_categories: int = MAX_ONE_HOT_CATEGORIES,
) -> list:
    """Distinct non-null values of ``col``, in first-seen order (by ``order_col``) or sorted."""
    values = df.where(F.col(col).isNotNull())
    if order == FIRST_SEEN:
        if order_col is None:
            raise ValueError("first_seen order needs an order column")
        rows = collect_bounded(values.groupBy(col).agg(F.min(order_col).alias("_first")), max_categories, col)
        return [r[col] for r in sorted(rows, key=lambda r: r["_first"])]
    if order == SORTED:
        rows = collect_bounded(values.select(col).distinct(), max_categories, col)
        return sorted(r[col] for r in rows)
    raise ValueError(f"unknown category order {order!r}")


def dummy_names(prefix: str, categories: Sequence) -> list[str]:
    """``prefix_value`` names; names equal up to case (ambiguous in Spark) get a numeric suffix."""
    names, seen = [], {}
    for v in categories:
        base = f"{prefix}_{v}"
        key = base.lower()
        if key in seen:
            seen[key] += 1
            base = f"{base}_{seen[key]}"
        else:
            seen[key] = 1
        names.append(base)
    return names


def one_hot(
    df: DataFrame,
    col: str,
    categories: Sequence,
    prefix: str | None = None,
    dtype: str = "int",
    keep_source: bool = True,
) -> DataFrame:
    """One column per category: 1/true where ``col`` equals it, else 0/false (missing gives 0)."""
    prefix = prefix or col
    names = dummy_names(prefix, categories)
    dummies = [F.col(col).eqNullSafe(F.lit(v)).cast(dtype).alias(n) for v, n in zip(categories, names)]
    kept = [F.col(c) for c in df.columns if keep_source or c != col]
    return df.select(*kept, *dummies)


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Label-encoding table: each distinct value of ``col`` (nulls excluded), its 0-based code in
    binary string order, and its row count. The numbering is distributed, so no category cap."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    coded = row_index(counts, [F.col(col)], name="code")
    return coded.select(col, F.col("code").cast("int").alias("code"), "rows")


def label_encode(df: DataFrame, col: str, out_col: str, codes: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` with the code of ``col`` from :func:`label_codes` (null for a missing value)."""
    codes = label_codes(df, col) if codes is None else codes
    table = small_side(codes.select(F.col(col).alias("_key"), F.col("code").alias(out_col)))
    return df.join(table, df[col] == table["_key"], "left").drop("_key")
