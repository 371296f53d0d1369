"""Ordered splits, seeded labels, mini-batches and corpus replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.random import draw, uniform_int
from tessera.operators.indexing import row_index


def split_bounds(n: int, train: float = 0.7, val: float = 0.15) -> tuple[int, int]:
    """Sizes of the train and validation parts: ``floor(train*n)`` and ``floor(val*n)`` in double
    precision; the test part is the rest."""
    return int(float(train) * n), int(float(val) * n)


def ordered_split(df: DataFrame, order_col: str, train: float = 0.7, val: float = 0.15,
                  index: str = "row_index") -> DataFrame:
    """Contiguous, unshuffled split in ``order_col`` order: adds ``row_index`` and ``split``."""
    indexed = row_index(df, [F.col(order_col)], name=index)
    n = indexed.count()
    n_train, n_val = split_bounds(n, train, val)
    i = F.col(index)
    split = F.when(i < n_train, F.lit("train")).when(i < n_train + n_val, F.lit("val")).otherwise(F.lit("test"))
    return indexed.withColumn("split", split)


def label_splits(df: DataFrame, order_col: str, train: float = 0.7, val: float = 0.15) -> DataFrame:
    """Add ``split`` as ``ordered_split`` does, for wide rows: only the ids are numbered, and every row
    is labelled by comparing its id with the first id of the validation and of the test part."""
    ids = row_index(df.select(order_col), [F.col(order_col)])
    n_train, n_val = split_bounds(n := ids.count(), train, val)
    starts = {r["row_index"]: r[order_col] for r in ids.where(F.col("row_index").isin(n_train, n_train + n_val)).collect()}
    if not n:
        return df.withColumn("split", F.lit("test"))
    i = F.col(order_col)
    return df.withColumn("split", F.when(i < starts[n_train], F.lit("train")).when(
        i < starts[n_train + n_val], F.lit("val")).otherwise(F.lit("test")))


def random_labels(key: str, classes: int = 2, seed: int = 42):
    """Uniform random class in ``[0, classes)`` depending only on ``seed`` and the key."""
    return uniform_int(seed, key, classes, 0, "label")


def assign_batches(df: DataFrame, key: str, batch_size: int, epochs: int = 1, shuffle: bool = True,
                   seed: int = 42) -> DataFrame:
    """Fixed-size mini-batches per epoch, reshuffled every epoch when ``shuffle``; the short last
    batch is kept. Adds ``epoch`` (from 1), ``batch_id`` and ``batch_position``.

    All epochs are numbered in one distributed pass over ``(epoch, shuffle key, key)``; since every
    epoch holds all n rows, ``index - (epoch - 1) * n`` is the position inside the epoch.
    """
    n = df.count()
    rows = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    order_key = draw(seed, key, F.col("epoch"), "shuffle") if shuffle else F.lit(0).cast("bigint")
    rows = rows.withColumn("_shuffle", order_key)
    indexed = row_index(rows, [F.col("epoch"), F.col("_shuffle"), F.col(key)], name="_i")
    pos = F.col("_i") - (F.col("epoch") - 1).cast("long") * F.lit(n)
    return indexed.withColumn("batch_id", F.floor(pos / batch_size).cast("int")).withColumn(
        "batch_position", F.pmod(pos, F.lit(batch_size)).cast("int")
    ).drop("_shuffle", "_i")


#: Bytes of different texts in a partition of repeated rows. Parquet stores a repeated text once, as long as a file's
#: different texts stay below a megabyte; beyond that it writes every copy out.
REPEATED_BYTES = 1 << 19


def replicate_rows(df: DataFrame, order_col: str, times: int) -> DataFrame:
    """Repeat all rows ``times`` times in order: ``copy`` 0..times-1 and ``new_id = copy * n + rank``
    (rank by ``order_col``), so new ids are dense and copies follow each other.

    A row's copies lie side by side, in partitions whose number follows the size of the texts."""
    texts = [F.coalesce(F.octet_length(F.col(c)), F.lit(0)).cast("long") for c, kind in df.dtypes if kind == "string"]
    size = df.agg(F.sum(sum(texts, F.lit(0).cast("long")))).first()[0] or 0
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // REPEATED_BYTES))
    ranked = row_index(df, [F.col(order_col)], name="_rank", partitions=parts)
    n = ranked.count()
    copies = ranked.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
    return copies.withColumn("new_id", F.col("copy").cast("long") * F.lit(n) + F.col("_rank")).drop("_rank")
