"""Exact quantiles per group.

Two plans give the same numbers. When the column has a bounded number of distinct
(group, value) pairs (ages, counts, prices on a grid), Spark's exact ``percentile`` aggregate is
used: its buffer is a value-to-count map, partially aggregated in every task, so a hot group costs
one small map per task however many rows it holds. Beyond the bound (continuous values), equal
values are counted first, so that a very common one is a single row; a running total over the
values in (group, value) order then says which ranks each of them takes, and only the values at the
ranks that a quantile needs are fetched. No task ever keeps a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import running_total
from tessera.operators.joins import small_side


# Distinct (group, value) pairs up to which the map-based percentile aggregate is used.
MAP_PLAN_MAX_DISTINCT = 1_000_000
RANK_BLOCKS = 1 << 20


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    probs: Sequence[float] = (0.5,),
    max_distinct: int = MAP_PLAN_MAX_DISTINCT,
) -> DataFrame:
    """Interpolated quantiles of the non-null ``value`` per ``by`` group.

    For probability p and n values the position is ``p * (n - 1)`` (0-based); between the two
    neighbouring order statistics a and b at fraction t the result is ``a + (b - a) * t`` for
    t < 0.5, ``(a + b) / 2`` at t = 0.5 and ``b - (b - a) * (1 - t)`` above. Output: ``by`` columns, ``prob``, ``n`` (the
    non-null count) and ``quantile``. Groups with no value give no row.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # HyperLogLog estimate (5% error), compared with half the bound to leave room for that error.
    pairs = vals.agg(F.approx_count_distinct(F.struct(*by, "_v"), 0.05).alias("d")).first()["d"]
    if pairs <= max_distinct // 2:
        return _map_quantiles(vals, by, probs)
    return _rank_quantiles(vals, by, probs)


def _map_quantiles(vals: DataFrame, by: list[str], probs: Sequence[float]) -> DataFrame:
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    per = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", prob_arr).alias("_q"))
    return per.select(*by, F.arrays_zip(prob_arr.alias("prob"), F.col("_q").alias("quantile")).alias("_z"), "n").select(
        *by, F.explode("_z").alias("_z"), "n"
    ).select(*by, F.col("_z.prob").alias("prob"), "n", F.col("_z.quantile").alias("quantile"))


def _rank_quantiles(vals: DataFrame, by: list[str], probs: Sequence[float]) -> DataFrame:
    values = running_total(vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")), [*by, "_v"], "_c", "_first")
    stats = values.groupBy(*by).agg(F.min("_first").alias("_start"), F.sum("_c").alias("n"))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    wanted = (
        stats.select(*by, "_start", "n", F.explode(prob_arr).alias("prob"))
        .withColumn("_pos", F.col("prob") * (F.col("n") - 1).cast("double"))
        .withColumn("_lo", F.col("_start") + F.floor("_pos").cast("bigint"))
        .withColumn("_hi", F.col("_start") + F.ceil("_pos").cast("bigint"))
        .withColumn("_t", F.col("_pos") - F.floor("_pos"))
    )
    # Ranks and values meet in blocks of ranks: about RANK_BLOCKS in all, so a common value spans few.
    total = values.agg(F.coalesce(F.sum("_c"), F.lit(0))).first()[0]
    block = total // RANK_BLOCKS + 1
    ranks = wanted.select(F.explode(F.array("_lo", "_hi")).alias("_idx")).distinct().withColumn("_block", F.expr(f"_idx div {block}"))
    spans = values.select("_v", "_first", "_c", F.explode(F.expr(f"sequence(_first div {block}, (_first + _c - 1) div {block})")).alias("_block"))
    picked = spans.join(small_side(ranks), "_block").where("_idx >= _first and _idx < _first + _c").select("_idx", "_v")
    lo = picked.select(F.col("_idx").alias("_lo"), F.col("_v").alias("_a"))
    hi = picked.select(F.col("_idx").alias("_hi"), F.col("_v").alias("_b"))
    t, a, b = F.col("_t"), F.col("_a"), F.col("_b")
    q = F.when(t == 0, a).when(t == 0.5, (a + b) / 2).when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (F.lit(1.0) - t))
    return wanted.join(lo, "_lo").join(hi, "_hi").select(*by, "prob", "n", q.alias("quantile"))


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), max_distinct: int = MAP_PLAN_MAX_DISTINCT) -> DataFrame:
    """Exact median per group; with an even count the mean of the two middle values."""
    return exact_quantiles(df, value, by, (0.5,), max_distinct).select(*by, "n", F.col("quantile").alias("median"))
