"""Dense row numbers over a total order, computed without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _ranged(df: DataFrame, order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with ``_part`` and the place in it, ``_place``.

    They are checkpointed, so that later passes see the same partitions, also after a lost executor.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned("_mono", _PART_SHIFT)
    return ranged.withColumn("_part", part).withColumn("_place", F.col("_mono") - F.shiftleft(part, _PART_SHIFT)).drop("_mono")


def _before(ranged: DataFrame, size: Column) -> Column:
    """Total ``size`` of all partitions before a row's own (one small row per partition is collected)."""
    by_part = {int(r["_part"]): int(r["size"]) for r in ranged.groupBy("_part").agg(size.alias("size")).collect()}
    offsets, running = [], 0
    for p in range(max(by_part, default=0) + 1):
        offsets.append(running)
        running += by_part.get(p, 0)
    return F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (F.col("_part") + 1).cast("int"))


def row_index(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (which must be a total order).

    Each row gets its position inside its range partition, and a running offset over the
    per-partition counts turns that into a global position.
    """
    ranged = _ranged(df, order, partitions)
    return ranged.withColumn(name, _before(ranged, F.count(F.lit(1))) + F.col("_place")).drop("_part", "_place")


def running_total(df: DataFrame, order: Sequence[str | Column], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole numbers ``weight`` over all rows before each row in ``order``
    (which must be a total order). No task sees more than one range of the rows."""
    ranged = _ranged(df, order, None)
    inside = F.sum(weight).over(Window.partitionBy("_part").orderBy("_place")) - F.col(weight)
    return ranged.withColumn(name, _before(ranged, F.sum(weight)) + inside).drop("_part", "_place")
