"""Streaming jobs. Each ``*_stream`` function wires a stream from a landing folder to its sink and
processes what has arrived; the registered ``(spark, data_dir)`` jobs run it over a table's files
with a fresh checkpoint and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import predict_class
from tessera.operators import text as X
from tessera.operators.training_log import EPOCH_KEYS
from tessera.plans.models import SurvivalRun, fit_survival_split, load_survival
from tessera.session import new_output_dir
from tessera.sources.tables import read_table
from tessera.streaming.common import (
    change_log_writer,
    compact_change_log,
    read_change_log,
    run_until_caught_up,
    table_stream,
)

# Scoring records arrive at most this long after they were scored.
SCORE_LATENESS = "36 hours"


# --- passengers: upsert -------------------------------------------------------------------------


def latest_passengers(stream: DataFrame) -> DataFrame:
    """The latest loaded version of each passenger, kept in the state store. An older version arriving
    late never wins, because the state holds the maximum ``loaded_at`` seen."""
    others = [c for c in stream.columns if c not in ("PassengerId", "loaded_at")]
    latest = stream.groupBy("PassengerId").agg(F.max(F.struct("loaded_at", *others)).alias("r"))
    return latest.select(*[F.col("PassengerId") if c == "PassengerId" else F.col("r." + c).alias(c) for c in stream.columns])


def passengers_upsert_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain the latest version of each passenger; every batch appends the passengers it changed to the
    change log at ``out``."""
    run_until_caught_up(latest_passengers(stream).writeStream.outputMode("update").foreachBatch(change_log_writer(out)), checkpoint)


def passengers_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passenger table maintained from manifest files as they arrive."""
    base = new_output_dir(spark, "passengers_stream_upsert")
    stream = table_stream(spark, data_dir, "passengers")
    passengers_upsert_stream(stream, f"{base}/changes", f"{base}/checkpoint")
    return compact_change_log(spark, f"{base}/changes", stream.schema, ["PassengerId"])


SURVIVAL_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)


def survival_scores_stream(stream: DataFrame, run: SurvivalRun, out: str, checkpoint: str) -> None:
    """Predict each passenger from the latest loaded version as files arrive; every batch appends the
    predictions of the passengers it changed to the change log at ``out``."""
    def score(batch: DataFrame, batch_id: int) -> None:
        change_log_writer(out)(run.predict(batch, ("loaded_at",)), batch_id)

    run_until_caught_up(latest_passengers(stream).writeStream.outputMode("update").foreachBatch(score), checkpoint)


def score_passengers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for passengers as manifest files arrive, from a survival model read back from storage; a
    later correction replaces the passenger's prediction."""
    base = new_output_dir(spark, "score_passengers_stream")
    fit_survival_split(spark, data_dir, f"{base}/run")
    run = load_survival(spark, f"{base}/run")
    survival_scores_stream(table_stream(spark, data_dir, "passengers"), run, f"{base}/changes", f"{base}/checkpoint")
    return compact_change_log(spark, f"{base}/changes", SURVIVAL_SCHEMA, ["PassengerId"])


# --- scoring log: ingest and hourly accuracy ----------------------------------------------------


def _deduplicated_scores(stream: DataFrame) -> DataFrame:
    """Drop resent copies across the stream. Copies are identical, so they share ``scored_at``;
    the watermark bounds the state, and a copy arriving after it has passed is late and dropped."""
    return stream.withWatermark("scored_at", SCORE_LATENESS).dropDuplicates(["score_id", "scored_at"])


def scores_ingest_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append every arriving record, however late, with its predicted class to a Parquet table at
    ``out`` (the file sink's log makes the append exactly-once across restarts). Resent copies are
    taken out when the table is read, so the stream keeps no state."""
    rows = stream.withColumn("prediction", predict_class("scores"))
    run_until_caught_up(rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def scores_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated scoring log with predicted classes, ingested as a stream."""
    base = new_output_dir(spark, "scores_stream_ingest")
    scores_ingest_stream(table_stream(spark, data_dir, "model_scores"), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").dropDuplicates(["score_id"])


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("correct", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def scores_hourly_accuracy_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Hourly accuracy per run by scoring time, updated as records arrive; records up to 36 hours
    late still count, and each batch appends the windows it changed to the change log."""
    scored = _deduplicated_scores(stream).where(F.col("label").isNotNull() & F.col("scores").isNotNull())
    hit = (F.col("label") == predict_class("scores")).cast("long")
    agg = scored.groupBy("run_id", F.window("scored_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct")
    )
    rows = agg.select("run_id", F.col("w.start").alias("window_start"), "rows", "correct",
                      (F.col("correct") / F.col("rows")).alias("accuracy"))
    run_until_caught_up(rows.writeStream.outputMode("update").foreachBatch(change_log_writer(out)), checkpoint)


def scores_stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly accuracy per run from the arriving scoring log."""
    base = new_output_dir(spark, "scores_stream_accuracy")
    scores_hourly_accuracy_stream(table_stream(spark, data_dir, "model_scores"), f"{base}/changes", f"{base}/checkpoint")
    return compact_change_log(spark, f"{base}/changes", HOURLY_SCHEMA, ["run_id", "window_start"])


# --- training log monitor -----------------------------------------------------------------------

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("batches", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("correct", T.LongType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("loss_n", T.LongType()),
        T.StructField("loss_weighted", T.DoubleType()),
        T.StructField("loss_rows", T.LongType()),
    ]
)


def batch_log_monitor_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running sums per (run, epoch, split, attempt) from arriving batch records, resent copies
    dropped; each batch appends the sums it changed to the change log. Records count however late
    they come, so the ids seen stay in the state store."""
    once = stream.dropDuplicates(["log_id"])
    has_loss = F.col("loss").isNotNull()
    sums = once.groupBy(*EPOCH_KEYS, "attempt").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_rows").cast("long").alias("rows"),
        F.sum("correct").cast("long").alias("correct"),
        F.sum("loss").alias("loss_sum"),
        F.count("loss").alias("loss_n"),
        F.sum(F.col("loss") * F.col("batch_rows")).alias("loss_weighted"),
        F.sum(F.when(has_loss, F.col("batch_rows"))).cast("long").alias("loss_rows"),
    )
    run_until_caught_up(sums.writeStream.outputMode("update").foreachBatch(change_log_writer(out)), checkpoint)


def epoch_metrics_from_attempts(sums: DataFrame) -> DataFrame:
    """Per-epoch metrics from per-attempt sums, counting only the highest attempt of each
    (run, epoch) even when a lower attempt's records arrived first."""
    top = sums.groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    cur = sums.join(top, ["run_id", "epoch", "attempt"], "left_semi")
    return cur.select(
        *EPOCH_KEYS, "batches", "rows",
        (F.col("correct") / F.col("rows")).alias("accuracy"),
        (F.col("loss_sum") / F.col("loss_n")).alias("loss_batch_mean"),
        (F.col("loss_weighted") / F.col("loss_rows")).alias("loss_row_mean"),
    )


def batch_log_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss and accuracy per run, maintained from the arriving batch log."""
    base = new_output_dir(spark, "batch_log_stream_monitor")
    batch_log_monitor_stream(table_stream(spark, data_dir, "batch_log"), f"{base}/changes", f"{base}/checkpoint")
    sums = compact_change_log(spark, f"{base}/changes", ATTEMPT_SCHEMA, [*EPOCH_KEYS, "attempt"])
    return epoch_metrics_from_attempts(sums)


# --- corpus: encode arriving texts --------------------------------------------------------------

ENCODED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("label", T.IntegerType()),
    ]
)


def corpus_encode_stream(stream: DataFrame, vocab: DataFrame, out: str, checkpoint: str, max_length: int = 50) -> None:
    """Encode each arriving batch of texts with a vocabulary fixed beforehand and append the
    sequences to the change log at ``out``."""
    frozen = vocab.select("token", "token_id")

    def encode(batch: DataFrame, batch_id: int) -> None:
        texts = X.with_tokens(batch.where(F.col("text").isNotNull()))
        seqs = X.encode_sequences(texts, frozen, max_length, "doc_id", keep=("label",)).select("doc_id", "ids", "label")
        change_log_writer(out)(seqs, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(encode), checkpoint)


def corpus_stream_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length id sequences of texts as they arrive, with the vocabulary computed once from
    the corpus table before the stream starts."""
    base = new_output_dir(spark, "corpus_stream_encode")
    corpus = read_table(spark, data_dir, "corpus")
    vocab = X.build_vocabulary(X.with_tokens(corpus.where(F.col("text").isNotNull())), 5000)
    corpus_encode_stream(table_stream(spark, data_dir, "corpus"), vocab, f"{base}/changes", f"{base}/checkpoint")
    return read_change_log(spark, f"{base}/changes", ENCODED_SCHEMA).select("doc_id", "ids", "label")
