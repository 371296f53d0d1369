"""Imputation: fit a small statistic, then fill missing values from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import small_side
from tessera.operators.quantiles import exact_median

FIRST_SEEN = "first_seen"
SMALLEST = "smallest"


def group_median(df: DataFrame, col: str, by: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Median of the non-null ``col`` per ``by`` group, one row per group present.

    Columns: ``by``, ``median_<col>``, ``values`` (non-null count) and ``rows``. ``exact=True``
    interpolates the two middle values of an even count; ``exact=False`` uses a quantile sketch
    whose rank error is at most ``n / accuracy`` and which returns an observed value.
    """
    by = list(by)
    sizes = df.groupBy(*by).agg(F.count(col).alias("values"), F.count(F.lit(1)).alias("rows"))
    name = f"median_{col}"
    if exact:
        med = exact_median(df, col, by).select(*by, F.col("median").alias(name))
        return sizes.join(med, on=by, how="left").select(*by, name, "values", "rows")
    approx = df.groupBy(*by).agg(F.percentile_approx(F.col(col), 0.5, accuracy).cast("double").alias(name))
    return sizes.join(approx, on=by, how="left").select(*by, name, "values", "rows")


def impute_group_median(
    df: DataFrame, col: str, by: Sequence[str], medians: DataFrame | None = None, flag: str | None = None
) -> DataFrame:
    """Fill missing ``col`` with its group's median (see :func:`group_median`).

    Rows whose group has no value, or whose key is missing, stay missing. ``flag`` names an
    optional boolean column that is true where a value was filled in.
    """
    by = list(by)
    name = f"median_{col}"
    if medians is None:
        medians = group_median(df, col, by)
    table = small_side(medians.select(*by, name).where(F.col(name).isNotNull()))
    joined = df.join(table, on=by, how="left")
    out = joined
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & F.col(name).isNotNull())
    out = out.withColumn(col, F.coalesce(F.col(col), F.col(name)))
    cols = list(df.columns) + ([flag] if flag else [])
    return out.select(*cols)


def value_counts(df: DataFrame, col: str, order_col: str | None = None) -> DataFrame:
    """Non-null values of ``col`` with their count and, given ``order_col``, the first position seen."""
    aggs = [F.count(F.lit(1)).alias("count")]
    if order_col:
        aggs.append(F.min(order_col).alias("first_seen"))
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(*aggs)


def column_mode(df: DataFrame, col: str, ties: str = FIRST_SEEN, order_col: str | None = None):
    """Most frequent non-null value and its count, as a Python pair (``(None, None)`` if none).

    ``ties='first_seen'`` picks, among the most frequent, the value seen first by ``order_col``;
    ``ties='smallest'`` picks the smallest value. The counts table is a top-1 over one row per value.
    """
    if ties == FIRST_SEEN:
        if order_col is None:
            raise ValueError("first_seen ties need an order column")
        counts = value_counts(df, col, order_col)
        top = counts.orderBy(F.col("count").desc(), F.col("first_seen").asc()).limit(1).collect()
    elif ties == SMALLEST:
        counts = value_counts(df, col)
        top = counts.orderBy(F.col("count").desc(), F.col(col).asc()).limit(1).collect()
    else:
        raise ValueError(f"unknown tie rule {ties!r}")
    if not top:
        return None, None
    return top[0][col], int(top[0]["count"])


def impute_constant(df: DataFrame, col: str, value, flag: str | None = None) -> DataFrame:
    """Fill missing ``col`` with a fitted constant such as the mode."""
    filled = F.coalesce(F.col(col), F.lit(value)) if value is not None else F.col(col)
    out = df
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & F.lit(value is not None))
    return out.withColumn(col, filled)


def impute_mode(df: DataFrame, col: str, ties: str = FIRST_SEEN, order_col: str | None = None,
                flag: str | None = None) -> DataFrame:
    """Fill missing ``col`` with its mode under the given tie rule."""
    value, _ = column_mode(df, col, ties, order_col)
    return impute_constant(df, col, value, flag)
