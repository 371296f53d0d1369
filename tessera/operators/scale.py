"""Standardisation with population statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIP = "skip"
PROPAGATE = "propagate"


def fit_zscore(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Mean, population std, non-null count and row count of each column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"), F.count(x).alias(f"{c}__n")]
    row = df.agg(*aggs).collect()[0]
    return {
        c: {"mean": row[f"{c}__mean"], "std": row[f"{c}__std"], "n": row[f"{c}__n"], "rows": row["_rows"]}
        for c in cols
    }


def zscore(
    df: DataFrame,
    cols: Sequence[str],
    stats: dict[str, dict] | None = None,
    missing: str = SKIP,
    suffix: str = "",
) -> DataFrame:
    """``(x - mean) / std`` per column with the population std.

    A column with std 0 gives 0 for every present value. ``missing='skip'`` fits on present values
    and leaves missing ones missing; ``missing='propagate'`` turns a column with any missing value
    entirely missing. Results are written to ``<col><suffix>`` (in place when ``suffix`` is empty).
    """
    stats = stats or fit_zscore(df, cols)
    out = df
    for c in cols:
        s = stats[c]
        x = F.col(c).cast("double")
        if s["mean"] is None or (missing == PROPAGATE and s["n"] < s["rows"]):
            z = F.lit(None).cast("double")
        elif not s["std"]:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(float(s["mean"]))) / F.lit(float(s["std"]))
        out = out.withColumn(c + suffix, z)
    return out
