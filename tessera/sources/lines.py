"""Texts in plain UTF-8 files, one text per line, in the order of the file names.

Only a newline ends a line. An empty line is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, order_col: str, text_col: str = "text", files: int | None = None) -> None:
    """Write the non-null texts in ``order_col`` order; a line break inside a text becomes a space."""
    rows = df.where(F.col(text_col).isNotNull()).select(order_col, F.translate(text_col, "\n\r", "  ").alias("value"))
    ranged = rows.repartitionByRange(order_col) if files is None else rows.repartitionByRange(files, order_col)
    ranged.sortWithinPartitions(order_col).select("value").write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``text_id`` (from 0, without gaps, over all files in the binary order of their names) and
    ``text`` of every line, unchanged.

    The lines stay where they are read. Only the number of lines in each piece of a file is added up,
    a row per piece; a line's number is its place in its piece plus the lines before the piece.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
    pieces = read.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy("file", "start")) - F.col("lines")
    starts = pieces.select("file", "start", (before - F.col("first")).alias("shift"))
    return read.join(starts, ["file", "start"]).select((F.col("at") + F.col("shift")).alias("text_id"), "text")
