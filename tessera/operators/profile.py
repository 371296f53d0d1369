"""Profiling: shape, missing values, summary statistics, first and last rows, distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.indexing import row_index
from tessera.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column_name``, ``data_type`` (Spark's simple type
    name) and ``row_count`` (every row counted, repeats included)."""
    n = df.count()
    rows = [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, row_count bigint"
    return df.sparkSession.createDataFrame(rows, schema)


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Missing values per column in one pass: ``column_name``, ``nulls`` (and ``stage`` if given)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column_name", "nulls")
    if stage is not None:
        long = long.select(F.lit(stage).alias("stage"), "column_name", "nulls")
    return long


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns (booleans skipped).

    Quartiles interpolate between order statistics at ``p * (count - 1)``; they are computed by
    rank over a distributed sort, so a column of unique values never sits in one task.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = (
        exact_quantiles(long, "value", ["column_name"], (0.25, 0.5, 0.75))
        .groupBy("column_name")
        .agg(
            F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q25"),
            F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("q50"),
            F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q75"),
        )
    )
    return basic.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def head(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows first in ``order_col`` order, ascending (planned as a top-k)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def tail(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows last in ``order_col`` order, returned in ascending order."""
    return df.orderBy(F.col(order_col).desc()).limit(n).orderBy(F.col(order_col).asc())


def distinct_values(df: DataFrame, col: str, order_col: str, dropna: bool = True) -> DataFrame:
    """Distinct values of ``col`` in first-seen order: ``value``, ``rank`` (1-based) and
    ``first_seen`` (smallest ``order_col`` holding the value)."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    firsts = src.groupBy(F.col(col).alias("value")).agg(F.min(order_col).alias("first_seen"))
    ranked = row_index(firsts, [F.col("first_seen")], name="_r")
    return ranked.select("value", (F.col("_r") + 1).cast("int").alias("rank"), "first_seen")
