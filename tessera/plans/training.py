"""Training-history jobs over the mini-batch log and the run table: compaction, per-epoch
metrics, final accuracies and the image-model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import training_log as TL
from tessera.session import new_output_dir
from tessera.sources.tables import read_table, write_parquet

IMAGE_MODELS = ("DNN", "CNN")
BACKENDS = ("PyTorch", "TensorFlow")


def load_current_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.compact_batch_log(read_table(spark, data_dir, "batch_log"))


def load_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.epoch_metrics(load_current_log(spark, data_dir))


def load_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.final_metrics(load_epochs(spark, data_dir), read_table(spark, data_dir, "training_runs"))


def batch_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted batch log (resent and superseded records dropped), written as a table."""
    return write_parquet(load_current_log(spark, data_dir), new_output_dir(spark, "batch_log_current"))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss and accuracy per run and split."""
    return load_epochs(spark, data_dir)


def final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-epoch evaluation accuracy of every run."""
    return load_final(spark, data_dir)


def best_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-epoch evaluation accuracy and its epoch per run, beside the last-epoch accuracy."""
    runs = read_table(spark, data_dir, "training_runs")
    return TL.best_metrics(load_epochs(spark, data_dir), runs).select(
        "run_id", "model", "backend", "task", "best_epoch", "best_accuracy", "last_epoch", "final_accuracy", "gap"
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    image = load_final(spark, data_dir).where(F.col("task") == "image")
    return image.groupBy("model", "backend").agg(F.avg("final_accuracy").alias("cell"), F.count(F.lit(1)).alias("runs"))


def model_backend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final image-model accuracy as a model-by-backend table."""
    cells = _cells(spark, data_dir)
    wide = cells.groupBy("model").agg(
        *[F.max(F.when(F.col("backend") == b, F.col("cell"))).alias(b) for b in BACKENDS],
        F.sum("runs").alias("runs"),
    )
    models = spark.createDataFrame([(m,) for m in IMAGE_MODELS], "model string")
    return models.join(F.broadcast(wide), "model", "left").select(
        "model", *BACKENDS, F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best accuracy per image-model family, the CNN-DNN gap and the mean per backend."""
    cells = _cells(spark, data_dir).where(F.col("model").isin(*IMAGE_MODELS) & F.col("backend").isin(*BACKENDS))

    def cell_stat(fn, cond):
        return fn(F.when(cond, F.col("cell")))

    s = cells.agg(
        *[cell_stat(F.max, F.col("model") == m).alias("best_" + m) for m in IMAGE_MODELS],
        *[cell_stat(F.avg, F.col("backend") == b).alias("mean_" + b) for b in BACKENDS],
    )
    rows = [F.struct(F.lit("best_model").alias("kind"), F.lit(m).alias("name"), F.col("best_" + m).alias("value")) for m in IMAGE_MODELS]
    rows.append(F.struct(F.lit("gap").alias("kind"), F.lit("CNN-DNN").alias("name"), (F.col("best_CNN") - F.col("best_DNN")).alias("value")))
    rows += [F.struct(F.lit("backend_mean").alias("kind"), F.lit(b).alias("name"), F.col("mean_" + b).alias("value")) for b in BACKENDS]
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def training_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss (mean of batch means) and accuracy of every run with its model and backend.

    Three tables are written side by side: the history, which is returned, each run's final accuracy
    and the comparison of models."""
    base = new_output_dir(spark, "training_history_report")
    runs = read_table(spark, data_dir, "training_runs").select("run_id", "model", "backend")
    hist = load_epochs(spark, data_dir).join(runs, "run_id", "left")
    report = hist.select(
        "run_id", "model", "backend", "epoch", "split", "batches", F.col("loss_batch_mean").alias("loss"), "accuracy"
    )
    write_parquet(final_metrics(spark, data_dir), f"{base}/final_metrics")
    write_parquet(compare_models(spark, data_dir), f"{base}/compare_models")
    return write_parquet(report, f"{base}/history")


def compare_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast dense and convolutional image models learn: accuracy and training time by epoch, per
    model and backend."""
    runs = read_table(spark, data_dir, "training_runs").where(F.col("task") == "image")
    return TL.convergence(load_current_log(spark, data_dir), runs)
