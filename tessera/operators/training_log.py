"""Training logs: compacting mini-batch records and turning them into per-epoch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import distinct_by_key
from tessera.operators.joins import small_side

EPOCH_KEYS = ("run_id", "epoch", "split")


def compact_batch_log(log: DataFrame) -> DataFrame:
    """Drop resent copies (same ``log_id``) and records of attempts superseded by a restart.

    For each (run, epoch) only the highest attempt that logged it counts: a restart re-logs the
    interrupted epoch in full. Copies do not change a maximum, so it is taken from the raw log. The attempt table has one small row per (run, epoch).
    """
    once = distinct_by_key(log, "log_id")
    latest = log.groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    return once.join(small_side(latest), ["run_id", "epoch", "attempt"], "left_semi").select(*log.columns)


def epoch_metrics(current: DataFrame) -> DataFrame:
    """Per (run, epoch, split): batches, rows, accuracy, and loss both as the unweighted mean of
    batch means (a short last batch weighs as much as a full one) and as the row-weighted mean."""
    has_loss = F.col("loss").isNotNull()
    return current.groupBy(*EPOCH_KEYS).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_rows").cast("long").alias("rows"),
        (F.sum("correct") / F.sum("batch_rows")).alias("accuracy"),
        F.avg("loss").alias("loss_batch_mean"),
        (F.sum(F.col("loss") * F.col("batch_rows")) / F.sum(F.when(has_loss, F.col("batch_rows")))).alias("loss_row_mean"),
    )


def evaluation_split(task) -> F.Column:
    """The split a run is evaluated on: test for image runs, val for text runs."""
    return F.when(task == "image", F.lit("test")).otherwise(F.lit("val"))


def final_metrics(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Last-epoch (not best-epoch) evaluation accuracy per run, with the run's description."""
    info = small_side(runs.select("run_id", "model", "backend", "task", "epochs"))
    evals = epochs.join(info, "run_id").where(F.col("split") == evaluation_split(F.col("task")))
    last = evals.groupBy("run_id", "model", "backend", "task", "epochs").agg(
        F.max("epoch").alias("last_epoch"), F.max_by("accuracy", "epoch").alias("final_accuracy")
    )
    return last.select(
        "run_id", "model", "backend", "task", "epochs", "last_epoch", "final_accuracy",
        (F.col("last_epoch") == F.col("epochs")).alias("completed"),
    )


def best_metrics(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: the best evaluation accuracy, the earliest epoch reaching it, the last-epoch
    accuracy and the gap between them (how much a last-epoch report understates the run)."""
    info = small_side(runs.select("run_id", "model", "backend", "task"))
    evals = epochs.join(info, "run_id").where(F.col("split") == evaluation_split(F.col("task")))
    per = evals.groupBy("run_id", "model", "backend", "task").agg(
        F.max("accuracy").alias("best_accuracy"),
        F.min_by("epoch", F.struct(-F.col("accuracy"), F.col("epoch"))).alias("best_epoch"),
        F.max_by("accuracy", "epoch").alias("final_accuracy"),
        F.max("epoch").alias("last_epoch"),
    )
    return per.withColumn("gap", F.col("best_accuracy") - F.col("final_accuracy"))


def convergence(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model, backend and epoch: how many runs have test rows there, their mean accuracy on both
    splits, and the mean time they had trained for by then.

    An epoch lasts from its first to its last record in the run, so waiting between epochs or before
    a restart does not count. The window runs over one row per epoch of a run.
    """
    def accuracy(split: str):
        here = F.col("split") == split
        return F.try_divide(F.sum(F.when(here, F.col("correct"))), F.sum(F.when(here, F.col("batch_rows"))))

    at = F.col("logged_at").cast("timestamp")
    per_run = current.groupBy("run_id", "epoch").agg(
        accuracy("train").alias("train"), accuracy("test").alias("test"),
        (F.unix_micros(F.max(at)) - F.unix_micros(F.min(at))).alias("micros"),
    )
    so_far = F.sum("micros").over(Window.partitionBy("run_id").orderBy("epoch")) / 1e6
    per_run = per_run.withColumn("seconds", so_far).where(F.col("test").isNotNull())
    info = small_side(runs.select("run_id", "model", "backend"))
    return per_run.join(info, "run_id").groupBy("model", "backend", "epoch").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("train").alias("train_accuracy"), F.avg("test").alias("test_accuracy"),
        F.avg("seconds").alias("train_seconds"),
    )
