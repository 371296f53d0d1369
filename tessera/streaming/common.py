"""Stream sources and an append-only, replay-safe change log sink.

A stateful streaming query in update mode emits, per micro-batch, the new value of every key it
changed. :func:`change_log_writer` stores each batch under ``batch_id=<n>/sink_attempt=<id>``; a replayed
batch (after a restart) lands beside the first copy instead of overwriting it, so nothing is ever
deleted. An attempt counts once it is listed beside the log as complete, and
:func:`read_change_log` keeps one such attempt per batch. The current table is then the
latest value per key over all batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tessera.operators.dedup import latest_per_key


COMPLETE_SCHEMA = "batch_id long, sink_attempt string"


def file_stream(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream: ``<name>.parquet`` and ``<name>-*.parquet``, each a file
    or a folder of part files."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return file_stream(spark, f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet", "*.parquet", schema, max_files_per_trigger)


def change_log_writer(path: str):
    """``foreachBatch`` function appending each micro-batch to the change log at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(f"{path}/batch_id={batch_id}/sink_attempt={attempt}")
        done = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMPLETE_SCHEMA)
        done.write.mode("append").parquet(f"{path}-complete")

    return write


def _nothing_written(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_change_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All logged rows with their ``batch_id``, from one complete attempt per batch."""
    try:
        logged = spark.read.schema(
            T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("sink_attempt", T.StringType())])
        ).parquet(path)
        complete = spark.read.schema(COMPLETE_SCHEMA).parquet(f"{path}-complete")
    except AnalysisException as error:
        if not _nothing_written(error):
            raise
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    chosen = complete.groupBy("batch_id").agg(F.min("sink_attempt").alias("sink_attempt"))
    return logged.join(chosen, ["batch_id", "sink_attempt"], "left_semi").drop("sink_attempt")


def compact_change_log(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current value per key: the row from the latest batch that changed it."""
    logged = read_change_log(spark, path, schema)
    return latest_per_key(logged, list(keys), "batch_id").select(*schema.names)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
